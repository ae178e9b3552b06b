"""Allow and block rules for urls, applied by a sorted sweep over host intervals.

A host written with its labels reversed (``com.example.www.``) has all hosts below a
domain right behind that domain, so a rule for a domain covers one interval of keys.
Intervals nest or lie apart.  In key order, the rules that hold at a url are therefore
known from the last interval bound before it: each bound carries the stack of rules
that are active from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def interval_bounds(rules: DataFrame) -> DataFrame:
    """The bounds of the rules' key intervals, with the stack of rules active behind each.

    ``rules`` has columns host, path and verdict.  The interval of a host runs from its
    key to the key with ``/``, the character after the dot, in place of the last dot.
    """
    own = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .select(
            host_key(F.translate("host", UPPER, LOWER)).alias("key"),
            F.struct(
                (F.length("host") + F.length(F.coalesce("path", F.lit("")))).alias("size"),
                F.length("host").alias("host_size"),
                "verdict",
                F.coalesce("path", F.lit("")).alias("path"),
                F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
            ).alias("rule"),
        )
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )
    labels = F.split(F.rtrim(F.translate("key", ".", " ")), " ")
    above = own.select(
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")),
            )
        ).alias("outer_key"),
    )
    outer = own.select(F.col("key").alias("outer_key"), "rules")
    stacks = (
        above.join(outer, "outer_key")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_list("rules")).alias("inside"),
            F.flatten(F.collect_list(F.when(F.col("outer_key") != F.col("key"), F.col("rules")))).alias("after"),
        )
    )
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return stacks.select(F.col("key"), F.col("inside").alias("stack")).unionByName(
        stacks.select(end.alias("key"), F.col("after").alias("stack"))
    )


def url_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for each page's url.

    ``pages`` has page_id and url; ``rules`` has host, path (with its leading slash) and
    verdict.  A rule fits its host and all subdomains, for paths that begin with its own.
    Among rules of equal length the one with the longer host wins, then ``block``.
    Returns one row (page_id, host, path, rule, verdict) per page; where no rule fits,
    also for NULL urls and urls without ``://``, rule is NULL and verdict ``otherwise``.

    The urls are dealt out evenly, whatever their hosts, and every share is swept with
    all interval bounds; so a host with very many pages does not end up in one task.
    """
    shares = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stack_type = interval_bounds(rules).schema["stack"].dataType
    urls = pages.select(
        (F.monotonically_increasing_id() % shares).cast("int").alias("share"),
        F.lit(1).alias("is_url"),
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.lit(None).cast(stack_type).alias("stack"),
    ).withColumn("key", host_key(F.col("host")))
    bounds = interval_bounds(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.lit(0).alias("is_url"),
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"),
        "stack",
        "key",
    )
    sweep = Window.partitionBy("share").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(bounds).withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    return (
        swept.where("is_url = 1")
        .withColumn("best", F.array_max(fitting))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        )
    )

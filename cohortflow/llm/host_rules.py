"""Quality rules per document, and the verdict on a whole host that follows from them.

A host's share of failing documents is shrunk towards the share usual among hosts: the
fewer documents a host has, the more.  The strength of that pull is estimated from the
hosts themselves (a beta prior by the method of moments).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from .tables import fresh_name, keep

HOST_ROW_LIMIT = 1_000_000
"""Rejected hosts above this number are joined by shuffle instead of broadcast."""

SPACE = " \t\n\x0b\f\r"


def text_measures(documents: DataFrame, *more: Column) -> DataFrame:
    """doc_id, ``more``, and the measures of each whole text (NULL counts as empty).

    n_words and word_chars: words, runs of characters other than ASCII white space, and
    the characters in them.  n_symbols: characters of ``#*$%&|<>``.  n_dup_lines: lines
    with a word that equal an earlier line.  n_repeat_words: words that lie in a run of
    three words found at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("body", "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    words = documents.select("doc_id", *more, text.alias("body")).select(
        "*",
        F.array_remove(F.split("body", r"[ \t-\r]+"), "").alias("words"),
        lines.alias("lines"),
    )
    hashed = words.select(
        "*",
        F.size("words").alias("n"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
        # The places in a text need so many bits; the rest of 64 bits hold a run's hash.
        F.length(F.bin(F.size("words"))).alias("bits"),
    )
    runs = F.transform(
        F.slice("codes", F.lit(1), F.greatest(F.col("n") - 2, F.lit(0))),
        lambda x, i: F.call_function(
            "shiftleft", F.xxhash64(x, F.get("codes", i + 1), F.get("codes", i + 2)), F.col("bits")
        ).bitwiseOR(i.cast("bigint")),
    )
    # Once sorted, equal runs are neighbours.
    ordered = hashed.select("*", F.sort_array(runs).alias("runs"))
    code = lambda x: F.call_function("shiftrightunsigned", x, F.col("bits"))
    place = lambda x: x - F.call_function("shiftleft", code(x), F.col("bits"))
    repeated = F.sort_array(
        F.transform(
            F.filter(
                "runs",
                lambda x, i: F.coalesce(code(F.get("runs", i - 1)) == code(x), F.lit(False))
                | F.coalesce(code(F.get("runs", i + 1)) == code(x), F.lit(False)),
            ),
            place,
        )
    )
    covered = F.aggregate(
        "repeated",
        F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("sum")),
        lambda a, x: F.struct(
            x.alias("last"), (a["sum"] + F.least(x - a["last"], F.lit(3).cast("bigint"))).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return ordered.select("*", repeated.alias("repeated")).select(
        "doc_id",
        *[c for c in words.columns if c not in ("doc_id", "body", "words", "lines")],
        F.col("n").cast("bigint").alias("n_words"),
        F.length(F.translate("body", SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """host, documents, failures and the shrunk failure rate of each host.

    ``measured`` has columns host and base_failed; rows without a host are left out.
    """
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("bigint")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(
        F.sum("failures").alias("failures"),
        F.sum("documents").alias("documents"),
        F.var_samp(rate).alias("variance"),
        F.avg(1 / F.col("documents")).alias("noise"),
    ).first()
    mean = (moments["failures"] or 0) / max(moments["documents"] or 0, 1)
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    # What the rates vary beyond the chance variation of small hosts.
    spread = (moments["variance"] or 0.0) - mean * (1 - mean) * (moments["noise"] or 0.0)
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread > 0 else 1000.0
    return hosts.withColumn("rate", (F.col("failures") + strength * mean) / (F.col("documents") + strength))


def host_verdicts(documents: DataFrame, host: Column, max_rate: float = 0.5) -> DataFrame:
    """Judge every document by its own measures and by its host.

    A document is kept if it passes the rules itself and the shrunk failure rate of its
    host is at most ``max_rate``.  One row per document, repeated rows included; one
    without a host is judged by its own text.  Returns doc_id, the measures,
    base_failed, kept, host and host_rate (NULL unless the host is rejected).
    """
    name = fresh_name(documents, "host")
    measured = keep(
        text_measures(documents, host.alias(name)).withColumnRenamed(name, "host").withColumn("base_failed", base_failed()),
        "document-measures",
    )
    rejected = host_rates(measured).where(F.col("rate") > max_rate).select("host", F.col("rate").alias("host_rate"))
    return measured.join(broadcast_if_small(rejected, HOST_ROW_LIMIT), "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("host_rate").isNull()).alias("kept"),
        "host",
        "host_rate",
    )

"""Mix the sources of a corpus to target weights.

The corpus is a tree (for example domain, language, source).  A token budget is handed
down it: every node gives its children shares by their weights.  A child that cannot
use its share, because it has too few tokens, leaves the rest to its siblings; only
what all siblings together cannot use goes back to the parent's own siblings.  Each
leaf then takes whole passes over its documents and a prefix of one further pass, in an
order drawn anew for each pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from .tables import keep

LEAF_ROW_LIMIT = 500_000
"""Leaf tables above this many rows are joined by shuffle instead of broadcast."""

SLICES = 4096
"""Parts of a leaf's shuffled order; only the part with the cut is put in order."""




def _joined(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    """Left join in which NULL level names match each other."""
    other = right.select(*[F.col(n).alias(f"other_{n}") for n in names], *[c for c in right.columns if c not in names])
    condition = F.lit(True)
    for n in names:
        condition = condition & F.col(n).eqNullSafe(F.col(f"other_{n}"))
    return left.join(other, condition, "left").drop(*[f"other_{n}" for n in names])


def budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    total: float,
    max_epochs: float,
    flatten: float = 1.0,
    weights: DataFrame | None = None,
) -> DataFrame:
    """The token budget of every leaf.

    ``leaves`` has one row per leaf: its ``levels`` and its ``tokens``.  The weight of a
    node among its siblings is its tokens to the power ``flatten``, or what ``weights``
    (the levels, NULL below the node, and weight) says about it.
    """
    room = leaves.withColumn("room", F.col("tokens") * float(max_epochs))
    given = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = room.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
        nodes = nodes.withColumn("weight", F.pow(F.col("tokens").cast("double"), F.lit(float(flatten))))
        if weights is not None:
            deeper = F.lit(True)
            for n in levels[depth:]:
                deeper = deeper & F.col(n).isNull()
            own = weights.where(deeper & F.col(path[-1]).isNotNull()).groupBy(*path).agg(F.max("weight").alias("own"))
            nodes = _joined(nodes, own, path).withColumn("weight", F.coalesce("own", "weight")).drop("own")
        if given is None:
            nodes = nodes.withColumn("parent", F.lit(float(total)))
        else:
            nodes = _joined(nodes, given, above)
        # Raise a common level of tokens per weight until the parent's budget is used
        # up; children are full in the order of room per weight.
        fills = F.when(F.col("weight") > 0, F.col("room") / F.col("weight"))
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        before = family.orderBy(F.col("fills").asc_nulls_last(), *path).rowsBetween(Window.unboundedPreceding, -1)
        nodes = (
            nodes.withColumn("fills", fills)
            .withColumn("used", F.coalesce(F.sum("room").over(before), F.lit(0.0)))
            .withColumn("rest", F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", (F.col("parent") - F.col("used")) / F.greatest("rest", F.lit(1e-300)))
            .withColumn("open", F.when(F.col("level") < F.col("fills"), F.struct("used", "level")))
            .withColumn("open", F.min("open").over(family))
        )
        given = nodes.select(
            *path,
            F.when(F.col("weight") <= 0, 0.0)
            .otherwise(F.least("room", F.coalesce(F.col("open.level") * F.col("weight"), F.col("room"))))
            .alias("parent"),
        )
    return _joined(leaves, given, levels).withColumnRenamed("parent", "budget")


def _order(seed: int, epoch: Column, identity: Column) -> Column:
    """A place in the shuffled order of one pass, from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), epoch, identity).bitwiseAND(F.lit((1 << 63) - 1))


def leaf_passes(sizes: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """Whole passes of every leaf, and where its last, partial pass ends (``cut``).

    ``sizes`` has the levels, identity and tokens of each document.
    """
    plan = (
        plan.withColumn("full", F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9))
        .withColumn("wanted", F.col("budget") - F.col("full") * F.col("tokens"))
        .select(*levels, "full", "wanted")
    )
    placed = (
        _joined(sizes, broadcast_if_small(plan, LEAF_ROW_LIMIT), levels)
        .where("wanted >= 1")
        .withColumn("place", _order(seed, F.col("full") + 1, F.col("identity")))
        .withColumn("slice", F.shiftright("place", 63 - SLICES.bit_length() + 1))
    )
    leaf = [*levels, "slice"]
    slices = placed.groupBy(*leaf, "wanted").agg(F.sum("tokens").alias("sum"))
    running = Window.partitionBy(*levels).orderBy("slice")
    at_cut = (
        slices.withColumn("until", F.sum("sum").over(running))
        .where("until > wanted and until - sum <= wanted")
        .select(*leaf, (F.col("until") - F.col("sum")).alias("before"))
        .groupBy(*leaf)
        .agg(F.min("before").alias("before"))
    )
    inside = Window.partitionBy(*leaf).orderBy("place")
    cuts = (
        _joined(placed, broadcast_if_small(at_cut, LEAF_ROW_LIMIT), leaf)
        .where("before is not null")
        .withColumn("until", F.col("before") + F.sum("tokens").over(inside))
        .where("until > wanted")
        .groupBy(*levels)
        .agg(F.min("place").alias("cut"))
    )
    return _joined(plan, cuts, levels)


def mixed(
    documents: DataFrame,
    levels: Mapping[str, Column],
    total_tokens: float | None = None,
    max_epochs: float = 2.0,
    flatten: float = 0.7,
    weights: DataFrame | None = None,
    seed: int = 11,
) -> DataFrame:
    """The documents of the mixture, with their ``levels``, n_tokens and epoch.

    Tokens are words.  The budget is ``total_tokens``, or as many as the corpus has; no
    document is taken more often than ``max_epochs`` (rounded up) times.  A leaf's last
    pass ends before the document that would exceed its budget, so documents stay whole.
    Documents without words cost nothing and come along with every whole pass; a leaf
    that has no words at all is left out.  NULL
    level names form nodes of their own.  Columns of ``documents`` with the names of the
    result's own columns are replaced.
    """
    names = [f"__level_{i}" for i in range(len(levels))]
    own = dict(zip(names, levels.values()))
    # Equal rows share their place in the order: they are taken or left together.
    identity = F.xxhash64("doc_id", "text")
    tokens = F.regexp_count("text", F.lit(r"[^ \t-\r]+"))
    sizes = keep(
        documents.select(
            *[c.alias(n) for n, c in own.items()],
            identity.alias("identity"),
            F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"),
        ),
        "mixture-sizes",
    )
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if total_tokens is None:
        total_tokens = sizes.agg(F.sum("tokens")).first()[0] or 0
    if weights is not None:
        weights = weights.select(*[F.col(n).alias(o) for o, n in zip(names, levels)], "weight")
    plan = keep(budgets(leaves, names, total_tokens, max_epochs, flatten, weights), "mixture-budgets")
    passes = keep(leaf_passes(sizes, plan, names, seed), "mixture-passes")

    tagged = documents.select("*", *[c.alias(n) for n, c in own.items()])
    chosen = _joined(tagged, broadcast_if_small(passes, LEAF_ROW_LIMIT), names)
    last = _order(seed, F.col("full") + 1, identity)
    extra = ((F.col("wanted") >= 1) & (last < F.coalesce("cut", F.lit((1 << 63) - 1)))).cast("bigint")
    copies = F.coalesce(F.col("full") + extra, F.lit(0))
    out = [c for c in documents.columns if c not in {*levels, "n_tokens", "epoch"}]
    return chosen.where(copies > 0).select(
        *out,
        *[F.col(o).alias(n) for o, n in zip(names, levels)],
        F.coalesce(tokens, F.lit(0)).cast("bigint").alias("n_tokens"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("epoch"),
    )

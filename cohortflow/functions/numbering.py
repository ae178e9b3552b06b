"""Global row numbers 1..N in a given order, computed without a one-partition window.

The frame is range-partitioned and sorted by the order keys.  Each row is
tagged with its partition and its place inside it, and that tagged frame is written as a
Parquet table in the shared folder, so the numbers do not change if a lost
partition would otherwise be recomputed with other range bounds.  A small table of per-partition counts (one row per
partition and group) then gives every partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

_PART = "__part"
_MID = "__mid"


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    position: str = "position",
    group: str | None = None,
) -> DataFrame:
    """Add ``position``: 1..N in ``order`` (restarting per ``group`` when given).

    ``order`` must be a total order for the numbers to be reproducible.
    """
    spark = df.sparkSession
    keys = ([F.col(group)] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order]
    folder = new_run_dir(spark, "numbered")
    (
        df.orderBy(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(folder)
    )
    tagged = spark.read.parquet(folder)
    group_cols = [_PART] + ([group] if group else [])
    counts = tagged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    if group:
        before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition (and group): small by construction.
    offsets = counts.select(
        *group_cols, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
    )
    return (
        tagged.join(F.broadcast(offsets), group_cols)
        .withColumn(position, (F.col("__start") + F.col(_MID) - F.col("__first") + 1).cast("bigint"))
        .drop(_PART, _MID, "__first", "__start")
    )

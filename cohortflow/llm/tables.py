"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query run here at its end, not some time later."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def _written(df: DataFrame, folder: str) -> DataFrame:
    with _shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and read it back.

    Later stages then start from files that outlive any executor, and row ids or
    other values that depend on the order of a scan stay as they were written.
    """
    return _written(df, new_run_dir(df.sparkSession, purpose))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A way to ``keep`` tables that are read only inside the block: they are removed at its end."""
    folders = []

    def hold(df: DataFrame, purpose: str) -> DataFrame:
        folders.append(new_run_dir(spark, purpose))
        return _written(df, folders[-1])

    try:
        yield hold
    finally:
        for folder in folders:  # all new folders, made above
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True for rows whose key, as text, falls in ``fold`` of ``folds``; NULL keys do not."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

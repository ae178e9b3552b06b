"""Loading raw inputs into typed tables, with incomplete rows kept apart."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..sinks.files import point_table
from .site import ConfigError, read_config, site_settings
from .tables import complete, read_table

QUARANTINE_FLAG = "quarantined"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _both_folders_open(spark: SparkSession) -> Iterator[None]:
    """Let each task write to both folders of a table at once.

    Otherwise Spark sorts the rows of a task by folder first, and holds them all for that.
    """
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, str(max(2, int(before))))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def load_inputs(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write every clinical input under ``target`` as a typed table.

    Each table is read once and written once, partitioned by a
    ``quarantined`` flag: rows missing a column the extract needs land in
    ``quarantined=true`` under their table's folder, the rest in
    ``quarantined=false``.  Returns (input_table, rows_read, rows_kept,
    rows_quarantined), counted from the written folders.
    """
    parts = []
    for name, schema in schemas.INPUT_TABLES.items():
        # extra columns (for example the fact table's encounter and provider) are carried
        df = read_table(spark, root, name, schema, keep_extra=True)
        required = schemas.REQUIRED_INPUT_COLUMNS[name]
        flag = ~complete(required) if required else F.lit(False)
        path = f"{target.rstrip('/')}/{name}"
        with _both_folders_open(spark):
            df.withColumn(QUARANTINE_FLAG, flag).write.mode("errorifexists").partitionBy(
                QUARANTINE_FLAG
            ).parquet(path)
        written = spark.read.parquet(path)
        parts.append(
            written.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(~F.col(QUARANTINE_FLAG)).alias("rows_kept"),
                F.count_if(F.col(QUARANTINE_FLAG)).alias("rows_quarantined"),
            ).select(
                F.lit(name).alias("input_table"),
                *[F.col(c).cast("bigint") for c in ("rows_read", "rows_kept", "rows_quarantined")],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kept_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The typed, complete rows of one loaded input."""
    return spark.read.parquet(f"{target.rstrip('/')}/{name}").where(~F.col(QUARANTINE_FLAG)).drop(QUARANTINE_FLAG)


def quarantine(spark: SparkSession, target: str) -> DataFrame:
    """All quarantined rows as (input_table, row as JSON text)."""
    out = None
    for name in schemas.INPUT_TABLES:
        rows = spark.read.parquet(f"{target.rstrip('/')}/{name}").where(F.col(QUARANTINE_FLAG))
        part = rows.select(
            F.lit(name).alias("input_table"),
            F.to_json(F.struct(*[c for c in rows.columns if c != QUARANTINE_FLAG])).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_site_maps(spark: SparkSession, root: str, target: str, prefix: str) -> DataFrame:
    """Validate the site configuration and write it and the three maps (repeats
    removed) under ``target``, a new folder, then let the tables ``<prefix><name>``
    read them instead of earlier copies; returns (map_table, rows_loaded,
    distinct_local_codes).  Fails unless the configuration is one row with all
    obfuscation values 0."""
    config = read_config(spark, root)
    site_settings(config, require_ok=True)
    local = {
        "site_config": None,
        "code_map": "local_code",
        "med_map": "local_med_code",
        "lab_map": "local_lab_code",
    }
    parts = []
    tables = {}
    for name, code_col in local.items():
        df = read_table(spark, root, name).distinct()
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        tables[prefix + name] = (path, written.schema)
        distinct_codes = (
            F.count(F.lit(1)) if code_col is None else F.count_distinct(F.col(code_col))
        )
        parts.append(
            written.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows_loaded"),
                distinct_codes.cast("bigint").alias("distinct_local_codes"),
            ).select(F.lit(name).alias("map_table"), "rows_loaded", "distinct_local_codes")
        )
    for table, (path, schema) in tables.items():
        point_table(spark, table, path, schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["load_inputs", "load_site_maps", "kept_rows", "quarantine", "ConfigError"]

"""Saving the outputs as catalog tables and exporting them as CSV files.

Every write goes to a fresh, versioned folder, so a job that stops midway
leaves nothing that readers see.  The saved outputs are views that all follow one
version table; pointing that table at a new version switches them together.  A CSV
export is complete once its folder holds the list of its files.  Earlier versions are
left in place, never deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.csvtext import field_text
from ..schemas import OUTPUT_FILE_NAMES, OUTPUT_ORDER
from .csv_lines import FIELDS


def run_together(jobs, max_parallel: int = 4) -> list:
    """Run independent Spark actions from several threads (one job each)."""
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def run_id() -> str:
    """A new, time-ordered identifier for one write."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log table, empty before its first row is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def save_table(spark: SparkSession, df: DataFrame, name: str, folder: str) -> str:
    """Write ``df`` to ``folder`` (a new folder) and point table ``name`` at it,
    replacing any table of that name."""
    df.write.mode("errorifexists").parquet(folder)
    return point_table(spark, name, folder, df.schema)


def point_table(spark: SparkSession, name: str, folder: str, schema: StructType) -> str:
    """Let table ``name`` (may be qualified by its database) read ``folder``.

    An existing table of the same columns switches in one step, without a moment in
    which it is missing; only a change of columns needs the table to be made anew.
    """
    quoted = quote_name(name)
    if spark.catalog.tableExists(name):
        columns = [(f.name, f.dataType) for f in schema]
        if [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)
    return name


VERSION_TABLE = "ExtractVersion"


def point_tables(
    spark: SparkSession, written: Mapping[str, DataFrame], folder: str, prefix: str, places: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Let the views ``<prefix><LocalPatient...>`` show the outputs written under ``folder``.

    ``places`` names the outputs' own folders, if these are not called as the outputs are.

    All versions of an output are partitions of one table.  The new ones are added first,
    unseen; then ``<prefix>ExtractVersion`` is switched to them, and with it all views at
    once.  Only a change of columns needs a view to be made anew.
    """
    version, folder = run_id(), folder.rstrip("/")
    names = {key: prefix + OUTPUT_FILE_NAMES[key] for key in written}
    places = places or {key: f"{folder}/{key}" for key in written}
    sources = {key: _add_version(spark, names[key], places[key], df.schema, version) for key, df in written.items()}
    pointer = f"{folder}/_versions/{version}"
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.parquet(pointer)
    current = prefix + VERSION_TABLE
    point_table(spark, current, pointer, StructType().add("version", "string"))
    for key, df in written.items():
        _show_version(spark, names[key], sources[key], current, df.columns)
    return names


def _add_version(spark: SparkSession, name: str, folder: str, schema: StructType, version: str) -> str:
    """Add ``folder`` as a version of output ``name``; returns the table of its versions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    table = f"{name}_{zlib.crc32(columns.encode()):08x}"
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {quote_name(table)} ({columns}, version string) USING parquet "
            f"PARTITIONED BY (version) LOCATION '{folder}_versions'"
        )
    spark.sql(f"ALTER TABLE {quote_name(table)} ADD PARTITION (version = '{version}') LOCATION '{folder}'")
    return table


def _show_version(spark: SparkSession, name: str, source: str, current: str, columns: list[str]) -> None:
    """Make view ``name`` show the current version in ``source``, unless it does already."""
    if spark.catalog.tableExists(name):
        known = spark.catalog.getTable(name)
        if known.tableType == "VIEW" and known.description == source:
            return
        if known.tableType != "VIEW":
            spark.sql(f"DROP TABLE {quote_name(name)}")
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(name)} COMMENT '{source}' AS SELECT {listed} FROM {quote_name(source)} "
        f"WHERE version = (SELECT max(version) FROM {quote_name(current)})"
    )


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], prefix: str, root: str
) -> DataFrame:
    """Save each output as ``<prefix><LocalPatient...>``; returns (saved_table, rows)."""
    folder = f"{root.rstrip('/')}/{run_id()}"
    run_together([lambda k=k, df=df: df.write.mode("errorifexists").parquet(f"{folder}/{k}") for k, df in tables.items()])
    counts = []
    for name in point_tables(spark, tables, folder, prefix).values():
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("saved_table"), "rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


UPSTREAM_TABLES = (
    "DailyCounts",
    "ClinicalCourse",
    "Demographics",
    "Labs",
    "Diagnoses",
    "Medications",
)
"""Aggregate tables of the cohort's upstream job that are saved unchanged
next to the extract when they are given."""


def save_upstream_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], prefix: str, root: str
) -> DataFrame | None:
    """Save the given upstream aggregate tables as ``<prefix><name>``, unchanged;
    names not given (or given as None) are skipped.  Returns (saved_table, rows)."""
    version = run_id()
    counts = None
    for name in UPSTREAM_TABLES:
        df = tables.get(name)
        if df is None:
            continue
        full = prefix + name
        save_table(spark, df, full, f"{root.rstrip('/')}/{full}/{version}")
        part = spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(full).alias("saved_table"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


FILE_LIST = "file_list"

CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""',
}


def write_csv_files(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    decimals: str = "fixed",
    with_siteid: bool = True,
) -> tuple[str, DataFrame]:
    """Write each output as ordered CSV files, each with a header line.

    ``target`` is a lasting folder; every run adds a time-ordered folder to it, which
    counts once its list of files is written, as the last step (see
    :func:`current_csv_files`).  The part files, read in name order, give the rows in
    order.  Values are quoted only when they need it; empty text is ``""`` and a missing
    value is nothing, so both read back as they were (Spark's own reader tells them apart
    if its ``nullValue`` is not the empty text).  Returns the run folder and
    (file_table, rows) with the number of data rows of each table (pass written tables
    so counting is cheap).
    """
    folder = f"{target.rstrip('/')}/{run_id()}"
    counts = None
    writes = []
    for key, df in tables.items():
        name = OUTPUT_FILE_NAMES[key]
        fields = (["siteid"] if with_siteid else []) + list(FIELDS[key])
        rows = df.orderBy(*OUTPUT_ORDER[key]).select(
            *[field_text(F.col(c), df.schema[c].dataType, decimals).alias(c) for c in fields]
        )
        path = f"{folder}/{name}"
        writes.append(lambda rows=rows, path=path: rows.write.mode("errorifexists").options(**CSV_FORMAT).csv(path))
        count = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("file_table"), F.col("rows").cast("bigint")
        )
        counts = count if counts is None else counts.unionByName(count)
    run_together(writes)
    counts.coalesce(1).write.json(f"{folder}/{FILE_LIST}")
    return folder, spark.read.schema("file_table string, rows bigint").json(f"{folder}/{FILE_LIST}")


def current_csv_files(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete CSV export below ``target``."""
    lists = spark.read.schema("file_table string").json(f"{target.rstrip('/')}/*/{FILE_LIST}")
    newest = lists.agg(F.max(F.col("_metadata.file_path"))).first()[0]
    return newest and newest.rsplit(f"/{FILE_LIST}/", 1)[0]

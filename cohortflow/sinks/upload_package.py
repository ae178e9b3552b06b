"""The extract as one CSV file per table, with a manifest, ready for upload.

Spark writes each table as ordered part files, which are then joined as bytes behind one
header line; no table passes through a single task.  The manifest is written last, so a
folder without one is not finished.  The mapping holds real patient numbers and goes to a
folder of its own, outside the upload.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.checksums import joined_crc32
from ..functions.csvtext import field_text
from ..functions.hadoop_files import join_files, write_bytes
from ..schemas import OUTPUT_FILE_NAMES, OUTPUT_ORDER
from .csv_lines import FIELDS
from .files import CSV_FORMAT, run_id, run_together

PRIVATE_TABLES = ("patient_mapping",)
MANIFEST = "file_name string, rows bigint, bytes bigint, crc32 bigint"

ROWS_PER_PART = 2_000_000
"""Keeps a part file small enough to be checked in memory."""


def write_single_csv(
    df: DataFrame, key: str, path: str, work: str, decimals: str = "fixed", with_siteid: bool = True
) -> tuple[int, int, int]:
    """Write output ``key`` as the one CSV file ``path``, in delivery order.

    The parts are first written to ``work``, a new folder in the same store.  Returns the
    file's data rows, bytes and CRC-32.
    """
    spark = df.sparkSession
    fields = (["siteid"] if with_siteid else []) + list(FIELDS[key])
    rows = df.orderBy(*OUTPUT_ORDER[key]).select(
        *[field_text(F.col(c), df.schema[c].dataType, decimals).alias(c) for c in fields]
    )
    options = {**CSV_FORMAT, "header": False, "maxRecordsPerFile": ROWS_PER_PART}
    rows.write.mode("errorifexists").options(**options).csv(work)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(work)
    parts = files.where("length > 0").select("path", "length", F.crc32("content").alias("crc32")).collect()
    parts.sort(key=lambda part: _place(part["path"]))
    header = (",".join(fields) + "\n").encode()
    join_files(spark, header, [part["path"] for part in parts], path)
    checksum = joined_crc32(header, [(part["crc32"], part["length"]) for part in parts])
    return df.count(), len(header) + sum(part["length"] for part in parts), checksum


def _place(path: str) -> tuple[int, str]:
    """Where a part file stands: by its task's number, then by its own."""
    name = path.rsplit("/", 1)[1]
    return int(name.split("-")[1]), name


def write_upload_package(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str, decimals: str = "fixed", with_siteid: bool = True
) -> tuple[str, DataFrame]:
    """Write a new package below ``target`` and return its folder and its files' figures.

    ``<folder>/upload`` holds one file per table and ``manifest.csv``; ``<folder>/private``
    holds the mapping.  The same tables give the same bytes.  Pass written tables: each is
    read for its rows and for their number.
    """
    folder = f"{target.rstrip('/')}/{run_id()}"

    def write(key: str) -> tuple:
        name = f"{OUTPUT_FILE_NAMES[key]}.csv"
        place = "private" if key in PRIVATE_TABLES else "upload"
        figures = write_single_csv(tables[key], key, f"{folder}/{place}/{name}", f"{folder}/parts/{key}", decimals, with_siteid)
        return (name, *figures)

    written = run_together([lambda key=key: write(key) for key in tables])
    listed = [row for key, row in zip(tables, written) if key not in PRIVATE_TABLES]
    lines = ["file_name,rows,bytes,crc32", *(",".join(map(str, row)) for row in listed)]
    write_bytes(spark, f"{folder}/upload/manifest.csv", ("\n".join(lines) + "\n").encode())
    return folder, spark.createDataFrame(written, MANIFEST)

"""Pooling the delivered CSV files of several sites into common tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.checks import check_primary_key
from ..schemas import OUTPUT_FILE_NAMES, OUTPUT_KEYS, OUTPUT_SCHEMAS
from ..sinks.csv_lines import FIELDS
from ..sinks.files import CSV_FORMAT, point_table

POOLED = ("patient_summary", "clinical_course", "patient_observations")
MISSING_TEXT = "\\N"
"""Set as the reader's mark for a missing value, so that empty text stays text."""


class PoolingError(ValueError):
    """The delivered files can't be pooled as they are."""


def read_delivered(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """One output of several CSV deliveries, in the columns and types of the extract."""
    declared = OUTPUT_SCHEMAS[table]
    in_file = T.StructType([declared[c] for c in ("siteid", *FIELDS[table])])
    options = {**CSV_FORMAT, "nullValue": MISSING_TEXT, "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    files = [f"{folder}/{OUTPUT_FILE_NAMES[table]}" for folder in folders]
    return spark.read.schema(in_file).options(**options).csv(files).select(*declared.names)


def pool_extracts(spark: SparkSession, deliveries: Mapping[str, str], prefix: str, root: str) -> DataFrame:
    """Save the deliveries of several sites as the tables ``<prefix><LocalPatient...>``.

    ``deliveries`` gives each site's folder of CSV files, as :func:`write_csv_files` returns
    it; ``root`` is a new folder.  Study numbers start at 1 in every site, so a patient is
    known by ``siteid`` and ``patient_num`` together.  Fails, before any table changes,
    when a key occurs twice within a site or rows carry the id of another site.  Returns
    rows and patients per site and table, zeros included.
    """
    written = {}
    for name in POOLED:
        path = f"{root.rstrip('/')}/{name}"
        read_delivered(spark, list(deliveries.values()), name).write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    repeated = check_primary_key(written, {name: ["siteid", *OUTPUT_KEYS[name]] for name in POOLED}).first()
    if repeated:
        raise PoolingError(f"{repeated['checked_table']} holds key {repeated['key_text']} more than once")
    sites = spark.createDataFrame([(site,) for site in deliveries], "siteid string")
    counts = None
    for name, df in written.items():
        part = df.groupBy("siteid").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("patient_num").alias("patients")
        )
        stranger = part.join(sites, "siteid", "left_anti").first()
        if stranger:
            raise PoolingError(f"{name} holds rows of {stranger['siteid']}, which delivered no files")
        part = sites.join(part, "siteid", "left").select(
            "siteid",
            F.lit(name).alias("output_table"),
            *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("row_count", "patients")],
        )
        counts = part if counts is None else counts.unionByName(part)
    for name, df in written.items():
        point_table(spark, prefix + OUTPUT_FILE_NAMES[name], f"{root.rstrip('/')}/{name}", df.schema)
    return counts

"""Observations maintained from a stream of facts, late facts included.

The stream side is stateless: each micro-batch of facts is joined to the
static cohort and maps and turned into candidate observation rows (output
key plus the exact value in 1e-11 units), which the file sink appends to a
folder.  The file sink records every committed file in its own log, and the
source offsets live in the checkpoint, so a query stopped at any point and
restarted with the same checkpoint neither loses nor repeats a fact.

The current observations are one aggregation over the candidate rows: a
daily lab mean covers every reading of its day whenever it arrived, so no
watermark is needed and no late fact is dropped.  Using no streaming state
also means no state store grows with the number of keys.

Committed files are merged from time to time into daily sums, one row per output
key.  A read then adds only the files that came after the last merge.  A merge counts
once its row in the log of merges is written, so one that stops midway changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.hadoop_files import path_exists
from ..operators.observations import (
    KEY,
    LAB_LOINC,
    OUTPUT_COLUMNS,
    ObservationSpec,
    finish_observations,
    observation_candidates,
)
from ..settings import SiteSettings
from ..sinks.files import read_log, run_id
from ..sources.tables import complete, typed


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its candidate rows and its progress."""

    candidates: str
    checkpoint: str
    merged: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        folder = folder.rstrip("/")
        return cls(f"{folder}/candidates", f"{folder}/checkpoint", f"{folder}/merged")


MERGE_AFTER = 200
"""Files that reads may have to add up before they are merged."""

CANDIDATES = (
    "patient_num bigint, days_since_admission int, concept_type string, concept_code string, v11 decimal(38,0), n bigint"
)
MERGE_LOG = "version string, files bigint"


def fact_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Facts arriving as Parquet files under ``source`` (a folder or a file
    pattern), in file order, typed and with incomplete rows left out."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)
    facts = typed(raw, schemas.FACTS)
    return facts.where(complete(schemas.REQUIRED_INPUT_COLUMNS["observation_fact"]))


def start_observations_stream(
    facts: DataFrame,
    cohort: DataFrame,
    settings: SiteSettings,
    med_map: DataFrame | None,
    lab_map: DataFrame | None,
    paths: StreamPaths,
    spec: ObservationSpec = ObservationSpec(),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending candidate observation rows of the fact stream.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs on ``processing_time`` triggers until stopped.
    """
    candidates = observation_candidates(facts, cohort, settings, med_map, lab_map, spec)
    writer = (
        candidates.writeStream.format("parquet")
        .option("path", paths.candidates)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def committed_files(spark: SparkSession, paths: StreamPaths) -> list[str]:
    """The candidate files that the stream has committed, in a fixed order."""
    if not path_exists(spark, f"{paths.candidates}/_spark_metadata"):
        return []  # files may be there, but none is committed yet
    return sorted(spark.read.schema(CANDIDATES).parquet(paths.candidates).inputFiles())


def _candidate_rows(spark: SparkSession, paths: StreamPaths, files: list[str]) -> tuple[DataFrame, list[str]]:
    """The merged sums with the rows of all ``files`` after them, and those later files."""
    last = read_log(spark, f"{paths.merged}/versions", MERGE_LOG).orderBy(F.desc("version")).first()
    read = spark.read.schema(CANDIDATES)
    if last is None:
        return (read.parquet(*files) if files else spark.createDataFrame([], CANDIDATES)), files
    known = {r[0] for r in spark.read.parquet(f"{paths.merged}/files/{last['version']}").collect()}
    later = [f for f in files if f not in known]
    sums = read.parquet(f"{paths.merged}/sums/{last['version']}")
    return (sums.unionByName(read.parquet(*later)) if later else sums), later


def merge_candidates(spark: SparkSession, paths: StreamPaths, after: int = MERGE_AFTER) -> bool:
    """Merge the committed files into daily sums, if at least ``after`` are not yet merged.

    The stream may go on meanwhile; one merge runs at a time."""
    files = committed_files(spark, paths)
    rows, later = _candidate_rows(spark, paths, files)
    if len(later) < max(1, after):
        return False
    version = run_id()
    sums = rows.groupBy(*KEY).agg(F.sum("v11").cast("decimal(38,0)").alias("v11"), F.sum("n").alias("n"))
    sums.write.mode("errorifexists").parquet(f"{paths.merged}/sums/{version}")
    names = spark.createDataFrame([(f,) for f in files], "file string")
    names.coalesce(1).write.mode("errorifexists").parquet(f"{paths.merged}/files/{version}")
    log = spark.createDataFrame([(version, len(files))], MERGE_LOG)
    log.write.mode("append").parquet(f"{paths.merged}/versions")
    return True


def current_observations(
    spark: SparkSession, paths: StreamPaths, siteid: str | None = None, files: list[str] | None = None
) -> DataFrame:
    """The observations as of the candidate rows committed so far (or those of ``files``)."""
    rows, _ = _candidate_rows(spark, paths, committed_files(spark, paths) if files is None else files)
    out = finish_observations(rows)
    if siteid is None:
        return out
    return out.select(F.lit(siteid).alias("siteid"), *OUTPUT_COLUMNS)


def lab_spec() -> ObservationSpec:
    """Only the daily lab mean branch."""
    return ObservationSpec(branches=(LAB_LOINC,))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")

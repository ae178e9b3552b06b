"""CSV exports kept current while facts arrive.

A stream turns arriving facts into candidate observations (see
:mod:`.observations_stream`).  While it runs, and once more after its end, the four CSV
files are written again whenever facts were committed since the last set.  Each set has a
folder of its own, which counts once its list of files is written: readers that open
:func:`~cohortflow.sinks.files.current_csv_files` always find four files of one state.
After a stop, a new call goes on where the stream's checkpoint is, and a set that already
covers all facts is not written again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.identity import rekey, stamp_site
from ..sinks.files import FILE_LIST, read_log, write_csv_files
from .observations_stream import StreamPaths, committed_files, current_observations, merge_candidates

EXPORT_LOG = "folder string, covers string"


def export_if_changed(
    spark: SparkSession,
    paths: StreamPaths,
    patient_tables: Mapping[str, DataFrame],
    mapping: DataFrame,
    siteid: str,
    target: str,
    **csv_options,
) -> str:
    """The folder of a CSV set that covers all committed facts, written only if there is none.

    ``patient_tables`` are the finished summary, course and mapping; ``mapping`` is the
    prepared mapping that replaces patient numbers in the observations.
    """
    files = committed_files(spark, paths)
    covers = hashlib.sha256("\n".join(files).encode()).hexdigest()
    log = f"{target.rstrip('/')}_log"
    last = read_log(spark, log, EXPORT_LOG).orderBy(F.desc("folder")).first()
    if last is not None and last["covers"] == covers:
        return last["folder"]
    observations = stamp_site(rekey(current_observations(spark, paths, siteid, files), mapping, prepared=True), siteid)
    staged = f"{paths.merged}/exported/{covers}"
    observations.write.mode("overwrite").parquet(staged)  # a stopped try for the same facts
    tables = {**patient_tables, "patient_observations": spark.read.parquet(staged)}
    folder, _ = write_csv_files(spark, tables, target, **csv_options)
    spark.createDataFrame([(folder, covers)], EXPORT_LOG).write.mode("append").parquet(log)
    return folder


def keep_exports_current(
    query: StreamingQuery,
    spark: SparkSession,
    paths: StreamPaths,
    patient_tables: Mapping[str, DataFrame],
    mapping: DataFrame,
    siteid: str,
    target: str,
    every_seconds: float = 60,
    **csv_options,
) -> DataFrame:
    """Export while ``query`` runs, at most every ``every_seconds``, and after its end.

    Returns (file_table, rows) of the last set.  A failure of the stream is raised here."""
    ended = False
    while not ended:
        ended = query.awaitTermination(every_seconds)
        merge_candidates(spark, paths)
        folder = export_if_changed(spark, paths, patient_tables, mapping, siteid, target, **csv_options)
    return spark.read.schema("file_table string, rows bigint").json(f"{folder}/{FILE_LIST}")

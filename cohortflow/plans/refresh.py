"""Daily refresh of saved extract tables by merging changes.

A refresh state folder keeps

* ``sums/``: the facts of every load, added up per patient, code and day.  All
  codes and patients are kept, so a code that is mapped later, or a patient who
  joins the cohort later, still has its history;
* ``loads/``: one row per applied load (load id, attempt folder);
* ``observations/`` and ``rebuilt/``: per version, the observations of the
  patients it rebuilt, and who they are.  A patient's current rows are those of
  the newest version that rebuilt the patient;
* ``published/<version>/``: the patient-level tables of a version, and the
  cohort, maps, settings and loads it was built from;
* ``versions/``: one row per complete version, written last.

A refresh compares the latest complete version with what holds now and rebuilds
the observations of the patients that can differ: those with facts in loads the
version lacks, with a new or changed cohort row, or with facts of a code whose
map entry changed.  So a run that stopped at any point is made good by the next
one, whichever load that brings.  A load id in the log is not applied again.
Every :data:`COMPACT_AFTER` versions, and when the settings change, all patients
are rebuilt and reading starts afresh from that version.

One refresh runs at a time on a state folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import PATIENT_ROW_LIMIT, broadcast_if_small
from ..operators.course import calendar, clinical_course
from ..operators.identity import mapping_identity
from ..operators.observations import (
    OUTPUT_COLUMNS,
    ObservationSpec,
    daily_sums,
    finish_observations,
    observation_candidates,
)
from ..operators.summary import patient_summary, summary_patients
from ..settings import SiteSettings
from ..sinks.files import read_log, run_id
from ..sources.site import SiteMaps

LOG_SCHEMA = "load_id string, attempt string"
VERSION_SCHEMA = "version string, load_id string, base string"
TABLES = ("patient_summary", "clinical_course", "patient_observations", "patient_mapping")
COHORT_COLUMNS = ("patient_num", "admission_date", "severe", "severe_date", "death_date")

COMPACT_AFTER = 30
"""Versions that reading may have to merge before all patients are rebuilt."""


def load_log(spark: SparkSession, state: str) -> DataFrame:
    """The applied loads, each with the attempt that counts."""
    log = read_log(spark, f"{state}/loads", LOG_SCHEMA)
    return log.groupBy("load_id").agg(F.min("attempt").alias("attempt"))


def append_load(spark: SparkSession, state: str, load_id: str, new_facts: DataFrame) -> bool:
    """Add one load of facts; False when it was already applied."""
    if not load_log(spark, state).where(F.col("load_id") == load_id).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    daily_sums(new_facts).write.mode("errorifexists").parquet(f"{state}/sums/load_id={load_id}/attempt={attempt}")
    spark.createDataFrame([(load_id, attempt)], LOG_SCHEMA).write.mode("append").parquet(f"{state}/loads")
    return True


def sums_of(spark: SparkSession, state: str, loads: DataFrame) -> DataFrame:
    """The daily sums of the given loads."""
    # load ids such as 2021-07-15 stay text
    schema = spark.read.parquet(f"{state}/sums").drop("load_id", "attempt").schema
    sums = spark.read.schema(schema.add("load_id", "string").add("attempt", "string")).parquet(f"{state}/sums")
    return sums.join(F.broadcast(loads), ["load_id", "attempt"], "left_semi").drop("load_id", "attempt")


def _version(spark: SparkSession, state: str, load_id: str | None = None):
    """The latest complete version, or the first one published for ``load_id``."""
    log = read_log(spark, f"{state}/versions", VERSION_SCHEMA)
    if load_id is None:
        return log.orderBy(F.desc("version")).first()
    return log.where(F.col("load_id") == load_id).orderBy("version").first()


def published(spark: SparkSession, state: str, table: str, version: str | None = None) -> DataFrame:
    """A table of the latest (or the given) version."""
    version = version or _version(spark, state)["version"]
    if table == "patient_observations":
        return _observations(spark, state, version)
    return spark.read.parquet(f"{state}/published/{version}/{table}")


def _observations(spark: SparkSession, state: str, version: str) -> DataFrame:
    """The observations as of ``version``: each patient's rows from the newest version
    up to it that rebuilt the patient."""
    log = read_log(spark, f"{state}/versions", VERSION_SCHEMA)
    base = log.where(F.col("version") == version).first()["base"]
    merged = log.where((F.col("base") == base) & (F.col("version") <= version))
    names = [r["version"] for r in merged.select("version").collect()]  # at most COMPACT_AFTER

    def parts(folder: str) -> DataFrame:
        return spark.read.option("basePath", f"{state}/{folder}").parquet(
            *[f"{state}/{folder}/version={name}" for name in names]
        )

    rows = parts("observations")
    if len(names) > 1:
        newest = parts("rebuilt").groupBy("patient_num").agg(F.max("version").alias("version"))
        rows = rows.join(broadcast_if_small(newest, PATIENT_ROW_LIMIT), ["patient_num", "version"], "left_semi")
    return rows.select("siteid", *OUTPUT_COLUMNS)


def _map_entries(maps: SiteMaps) -> DataFrame:
    """What the maps say about each local code, as text that can be compared."""
    med = maps.med_map.select(F.col("local_med_code").alias("concept_cd"), F.to_json(F.struct("med_class")).alias("entry"))
    lab = maps.lab_map.select(
        F.col("local_lab_code").alias("concept_cd"),
        F.to_json(F.struct("loinc", "scale_factor", "lab_units", "lab_name")).alias("entry"),
    )
    return med.unionByName(lab).distinct()


def _differences(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` in rows that only one of the tables has."""
    return a.exceptAll(b).select(column).unionByName(b.exceptAll(a).select(column)).distinct()


def _outdated(spark, state, previous: str, loads: DataFrame, cohort: DataFrame, entries: DataFrame) -> DataFrame:
    """Patients whose observations may differ from those of version ``previous``."""
    new_loads = loads.join(published(spark, state, "loads", previous), ["load_id", "attempt"], "left_anti")
    patients = sums_of(spark, state, new_loads).select("patient_num")
    patients = patients.unionByName(_differences(cohort, published(spark, state, "cohort", previous), "patient_num"))
    codes = _differences(entries, published(spark, state, "map_entries", previous), "concept_cd")
    if not codes.isEmpty():
        patients = patients.unionByName(
            sums_of(spark, state, loads).join(codes, "concept_cd", "left_semi").select("patient_num")
        )
    return patients.distinct()


def refresh_extract(
    spark: SparkSession,
    state: str,
    load_id: str,
    new_facts: DataFrame,
    cohort: DataFrame,
    admissions: DataFrame,
    demographics: DataFrame,
    date_list: DataFrame,
    maps: SiteMaps,
    settings: SiteSettings,
    as_of: dt.date,
    spec: ObservationSpec = ObservationSpec(),
) -> DataFrame:
    """Apply one daily load and publish a new version of the local extract
    (real patient numbers).  Returns (output_table, row_count, changed_rows).

    The summary and the course depend on the extract date for every patient and
    hold no fact data, so they are rebuilt from the patient-level inputs."""
    state = state.rstrip("/")
    done = _version(spark, state, load_id)
    if done is not None:
        return _counts(spark, state, done["version"])
    append_load(spark, state, load_id, new_facts)

    previous = _version(spark, state)
    version = run_id()
    folder = f"{state}/published/{version}"
    cohort_now = cohort.select(*COHORT_COLUMNS)
    rules = repr((settings, spec))
    built_from = {
        "cohort": cohort_now,
        "map_entries": _map_entries(maps),
        "loads": load_log(spark, state),
        "rules": spark.createDataFrame([(rules,)], "rules string"),
    }
    for name, df in built_from.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    loads, entries = (spark.read.parquet(f"{folder}/{name}") for name in ("loads", "map_entries"))

    base = previous["base"] if previous else version
    if previous:
        merged = read_log(spark, f"{state}/versions", VERSION_SCHEMA).where(F.col("base") == base).count()
        same_rules = published(spark, state, "rules", previous["version"]).first()["rules"] == rules
        if merged >= COMPACT_AFTER or not same_rules:
            base = version
    sums = sums_of(spark, state, loads)
    rebuilt = cohort_now.select("patient_num").distinct()
    if base != version:
        rebuilt = _outdated(spark, state, previous["version"], loads, cohort_now, entries)
    rebuilt_folder = f"{state}/rebuilt/version={version}"
    rebuilt.write.mode("errorifexists").parquet(rebuilt_folder)
    if base != version:
        patients = spark.read.parquet(rebuilt_folder).select("patient_num")
        sums = sums.join(broadcast_if_small(patients, PATIENT_ROW_LIMIT), "patient_num", "left_semi")
    finish_observations(
        observation_candidates(sums, cohort_now, settings, maps.med_map, maps.lab_map, spec)
    ).select(F.lit(settings.siteid).alias("siteid"), *OUTPUT_COLUMNS).write.mode("errorifexists").parquet(
        f"{state}/observations/version={version}"
    )

    tables = {
        "patient_summary": patient_summary(
            cohort_now, admissions, demographics, settings.siteid, settings.include_race, as_of
        ),
        "clinical_course": clinical_course(cohort_now, admissions, calendar(date_list), settings.siteid),
        "patient_mapping": mapping_identity(summary_patients(cohort_now, admissions), settings.siteid),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    spark.createDataFrame([(version, load_id, base)], VERSION_SCHEMA).write.mode("append").parquet(f"{state}/versions")
    return _counts(spark, state, version)


def _counts(spark: SparkSession, state: str, version: str) -> DataFrame:
    """Rows per published table, and the rows that this version rebuilt."""
    out = None
    for name in TABLES:
        table = published(spark, state, name, version).select(F.lit(1).alias("held"), F.lit(1).alias("rebuilt"))
        if name == "patient_observations":
            written = spark.read.parquet(f"{state}/observations/version={version}")
            table = table.withColumn("rebuilt", F.lit(0)).unionByName(
                written.select(F.lit(0).alias("held"), F.lit(1).alias("rebuilt"))
            )
        part = table.agg(F.count_if(F.col("held") == 1).alias("row_count"), F.count_if(F.col("rebuilt") == 1).alias("changed_rows"))
        part = part.select(F.lit(name).alias("output_table"), "row_count", "changed_rows")
        out = part if out is None else out.unionByName(part)
    return out

"""Saved observations kept right while the source corrects or withdraws facts.

The unit of correction is the encounter: a load names the encounters it replaces and holds
all their facts as they now stand.  An encounter without facts has been withdrawn.  For
each load the state folder keeps the facts' daily sums by encounter, and of an encounter
only those of its newest load count.  So no old reading has to be subtracted, and a load
that arrives twice changes nothing.

* ``sums/<load>/<attempt>`` and ``replaced/<load>/<attempt>``: one load's daily sums, and the
  encounters it replaces (all, for the first load);
* ``observations/<version>`` and ``changes/<version>``: the saved table after a load, and
  the rows in which it differs from the one before;
* ``versions``: one row per complete version, written last.

One load is applied at a time.  A stopped run leaves no version, and is repeated in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import PATIENT_ROW_LIMIT, broadcast_if_small
from ..operators.observations import KEY, OUTPUT_COLUMNS, daily_sums, finish_observations, observation_candidates
from ..settings import SiteSettings
from ..sinks.files import read_log, run_id
from ..sources.site import SiteMaps

VERSIONS = "version string, load_id string, attempt string"

ENCOUNTER_ROW_LIMIT = 5_000_000
"""Replaced encounters above this number are joined by shuffle."""


def _versions(spark: SparkSession, state: str) -> list:
    """All complete versions, oldest first; one per load."""
    return read_log(spark, f"{state}/versions", VERSIONS).orderBy("version").collect()


def saved_observations(spark: SparkSession, state: str) -> DataFrame:
    """The observations after the last load that was applied in full."""
    return spark.read.parquet(f"{state}/observations/{_versions(spark, state)[-1]['version']}")


def _write(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def current_sums(spark: SparkSession, state: str, loads: list[tuple[str, str]]) -> DataFrame:
    """The daily sums that count after ``loads`` (load id and attempt, oldest first)."""
    parts = []
    for place, (load_id, attempt) in enumerate(loads):
        sums = spark.read.parquet(f"{state}/sums/{load_id}/{attempt}")
        later = [spark.read.parquet(f"{state}/replaced/{load}/{name}") for load, name in loads[place + 1 :]]
        if later:
            replaced = later[0]
            for more in later[1:]:
                replaced = replaced.unionByName(more)
            replaced = broadcast_if_small(replaced.select("encounter_num").distinct(), ENCOUNTER_ROW_LIMIT)
            sums = sums.join(replaced, "encounter_num", "left_anti")
        parts.append(sums)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_load(
    spark: SparkSession,
    state: str,
    load_id: str,
    facts: DataFrame,
    encounters: DataFrame | None,
    cohort: DataFrame,
    maps: SiteMaps,
    settings: SiteSettings,
) -> DataFrame:
    """Apply one load and return what it changed in the saved observations.

    ``encounters`` holds the ``encounter_num`` of all replaced encounters; None for the
    first load, which holds all facts.  Only patients with facts in a replaced encounter,
    before or after, are computed anew.  Returns the key, change (added, removed or
    changed), old_value and new_value; for a load applied earlier, what it changed then.
    """
    state = state.rstrip("/")
    versions = _versions(spark, state)
    for row in versions:
        if row["load_id"] == load_id:
            return spark.read.parquet(f"{state}/changes/{row['version']}")
    if bool(versions) == (encounters is None):
        raise ValueError("the first load holds all facts, later ones name the encounters they replace")
    version = run_id()
    new = _write(daily_sums(facts, "encounter_num"), f"{state}/sums/{load_id}/{version}")
    loads = [(row["load_id"], row["attempt"]) for row in versions]
    patients = None
    if encounters is not None:
        listed = _write(encounters.select("encounter_num").distinct(), f"{state}/replaced/{load_id}/{version}")
        before = current_sums(spark, state, loads).join(
            broadcast_if_small(listed, ENCOUNTER_ROW_LIMIT), "encounter_num", "left_semi"
        )
        patients = _write(
            before.select("patient_num").unionByName(new.select("patient_num")).distinct(), f"{state}/patients/{version}"
        )
        patients = broadcast_if_small(patients, PATIENT_ROW_LIMIT)

    sums = current_sums(spark, state, [*loads, (load_id, version)])
    if patients is not None:
        sums = sums.join(patients, "patient_num", "left_semi")
    rows = finish_observations(observation_candidates(sums, cohort, settings, maps.med_map, maps.lab_map))
    rows = rows.select(F.lit(settings.siteid).alias("siteid"), *OUTPUT_COLUMNS)
    old = rows.where("false")
    if patients is not None:
        saved = spark.read.parquet(f"{state}/observations/{versions[-1]['version']}")
        old = saved.join(patients, "patient_num", "left_semi")
        rows = rows.unionByName(saved.join(patients, "patient_num", "left_anti"))
    rows = _write(rows, f"{state}/observations/{version}")
    if patients is not None:
        rows = rows.join(patients, "patient_num", "left_semi")
    changes = _write(observation_changes(old, rows), f"{state}/changes/{version}")
    spark.createDataFrame([(version, load_id, version)], VERSIONS).write.mode("append").parquet(f"{state}/versions")
    return changes


def observation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The keys in which two observation tables differ, with both values."""
    side = lambda df, name: df.select(*KEY, F.struct("value").alias(name))
    both = side(old, "old").join(side(new, "new"), KEY, "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return both.select(
        *KEY, change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")
    ).where("change is not null")

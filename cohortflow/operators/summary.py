"""Per-patient summary: follow-up, discharge status, outcomes, demographics.

Everything here is aggregated to one row per patient before it is joined, so
each join is between patient-level tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_days_since, rounded_days_since
from ..functions.sizing import MAP_ROW_LIMIT, broadcast_if_small
from ..schemas import DATE_SENTINEL, OTHER


def _sentinel():
    return F.lit(DATE_SENTINEL).cast("date")


def last_discharge(admissions: DataFrame) -> DataFrame:
    """Latest non-NULL discharge date per patient over all stays."""
    return admissions.groupBy("patient_num").agg(
        F.max("discharge_date").alias("last_discharge_date")
    )


def demographics_rollup(demographics: DataFrame) -> DataFrame:
    """One row per patient; each attribute its greatest non-NULL value (code point order)."""
    return demographics.groupBy("patient_num").agg(
        F.max("sex").alias("sex"),
        F.max("age_group").alias("age_group"),
        F.max("race").alias("race"),
    )


def follow_up_days(
    cohort: DataFrame, as_of: dt.date | dt.datetime, rounding: str = "calendar"
) -> DataFrame:
    """Days from each index date to ``as_of``: calendar days, or elapsed time
    rounded to the nearest day (``'nearest'``)."""
    days = (
        calendar_days_since(F.col("admission_date"), as_of)
        if rounding == "calendar"
        else rounded_days_since(F.col("admission_date"), as_of)
    )
    return cohort.select("patient_num", days.cast("int").alias("days_since_admission"))


def stay_status(admissions: DataFrame, as_of: dt.date) -> DataFrame:
    """Still in hospital when the last discharge equals ``as_of`` (the date then
    becomes the sentinel); otherwise 0 and the last discharge date."""
    still = F.col("last_discharge_date") == F.lit(as_of)
    return last_discharge(admissions).select(
        "patient_num",
        F.when(still, _sentinel()).otherwise(F.col("last_discharge_date")).alias("last_discharge_date"),
        F.when(still, 1).otherwise(0).alias("still_in_hospital"),
    )


def outcome_flags(cohort: DataFrame) -> DataFrame:
    """Severity passed through, death as a flag, sentinel dates for missing ones."""
    return cohort.select(
        "patient_num",
        F.col("severe").cast("int").alias("severe"),
        F.coalesce("severe_date", _sentinel()).alias("severe_date"),
        F.coalesce("death_date", _sentinel()).alias("death_date"),
        F.col("death_date").isNotNull().cast("int").alias("deceased"),
    )


def defaulted_demographics(rolled: DataFrame, include_race: int) -> list:
    """Columns of final sex, age group and race from rolled-up values."""
    race = (
        F.coalesce(F.col("race"), F.lit(OTHER)) if include_race else F.lit(OTHER)
    )
    return [
        F.coalesce(F.col("sex"), F.lit(OTHER)).alias("sex"),
        F.coalesce(F.col("age_group"), F.lit(OTHER)).alias("age_group"),
        race.alias("race"),
        F.lit(int(include_race)).alias("race_collected"),
    ]


def demographic_defaults(
    cohort: DataFrame, demographics: DataFrame, include_race: int
) -> DataFrame:
    """Final demographics per cohort patient: 'other' for missing values, and
    for race whenever the site does not collect it."""
    rolled = demographics_rollup(demographics)
    return cohort.select("patient_num").join(rolled, "patient_num", "left").select(
        "patient_num", *defaulted_demographics(rolled, include_race)
    )


def patient_summary(
    cohort: DataFrame,
    admissions: DataFrame,
    demographics: DataFrame,
    siteid: str,
    include_race: int,
    as_of: dt.date | dt.datetime,
    rounding: str = "calendar",
) -> DataFrame:
    """One row per cohort patient with at least one stay.

    The cohort is inner-joined to the per-patient stay status (so patients
    without stays drop out) and left-joined to the rolled-up demographics.
    """
    as_of_day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    days = (
        calendar_days_since(F.col("admission_date"), as_of)
        if rounding == "calendar"
        else rounded_days_since(F.col("admission_date"), as_of)
    )
    status = stay_status(admissions, as_of_day)
    rolled = demographics_rollup(demographics)
    joined = cohort.join(status, "patient_num", "inner").join(rolled, "patient_num", "left")
    return joined.select(
        F.lit(siteid).alias("siteid"),
        "patient_num",
        "admission_date",
        days.cast("int").alias("days_since_admission"),
        "last_discharge_date",
        "still_in_hospital",
        F.coalesce("severe_date", _sentinel()).alias("severe_date"),
        F.col("severe").cast("int").alias("severe"),
        F.coalesce("death_date", _sentinel()).alias("death_date"),
        F.col("death_date").isNotNull().cast("int").alias("deceased"),
        *defaulted_demographics(rolled, include_race),
    )


def summary_patients(cohort: DataFrame, admissions: DataFrame) -> DataFrame:
    """Cohort rows of the patients that have at least one stay.

    Stay patients are de-duplicated (map-side) before the semi join, so a
    patient with very many stays sends one row per task, not all stays."""
    return cohort.join(admissions.select("patient_num").distinct(), "patient_num", "left_semi")


def demographics_standardized(demographics: DataFrame, code_map: DataFrame) -> DataFrame:
    """Replace local sex and race values by the site's standard codes.

    A local value listed under two codes takes the smallest code.  Values not
    in the map, and NULLs, are kept.
    """
    lookup = code_map.groupBy("local_code").agg(F.min("code").alias("code"))
    lookup = broadcast_if_small(lookup, MAP_ROW_LIMIT)
    sex = lookup.select(F.col("local_code").alias("_sex_local"), F.col("code").alias("_sex_code"))
    race = lookup.select(F.col("local_code").alias("_race_local"), F.col("code").alias("_race_code"))
    return (
        demographics.join(sex, F.col("sex") == F.col("_sex_local"), "left")
        .join(race, F.col("race") == F.col("_race_local"), "left")
        .select(
            "patient_num",
            F.coalesce("_sex_code", "sex").alias("sex"),
            "age_group",
            F.coalesce("_race_code", "race").alias("race"),
        )
    )

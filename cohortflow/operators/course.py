"""Day-by-day clinical course relative to each patient's index date.

The report calendar is small and fixed (one row per day), so it is broadcast
and every day-level row is produced by exploding a bounded date range per
patient or per stay and equi-joining it to the calendar: there is no
nested-loop or cartesian join.  Stay days are de-duplicated on (patient,
day), so a patient with very many stays is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import PATIENT_ROW_LIMIT, broadcast_if_small
from ..schemas import DATE_SENTINEL

CALENDAR_ROW_LIMIT = 200_000
"""A calendar above this many days is joined by shuffle instead of broadcast."""


@dataclass(frozen=True)
class Calendar:
    """The distinct report days and their bounds."""

    days: DataFrame
    first: dt.date | None
    last: dt.date | None


def calendar(date_list: DataFrame) -> Calendar:
    days = date_list.where(F.col("d").isNotNull()).select("d").distinct()
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return Calendar(broadcast_if_small(days, CALENDAR_ROW_LIMIT), bounds["lo"], bounds["hi"])


def _days_between(lo, hi):
    """Dates lo..hi as an array, empty when lo > hi (never counting down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def _on_calendar(df: DataFrame, cal: Calendar, lo, hi) -> DataFrame:
    """Explode each row's days in [lo, hi] clipped to the calendar, keeping calendar days."""
    if cal.first is None:
        return df.withColumn("d", F.lit(None).cast("date")).limit(0)
    lo = F.greatest(lo, F.lit(cal.first))
    hi = F.least(hi, F.lit(cal.last))
    exploded = df.withColumn("d", F.explode(_days_between(lo, hi)))
    return exploded.join(cal.days, "d", "left_semi")


def patient_day_spine(patients: DataFrame, cal: Calendar) -> DataFrame:
    """One row per patient and calendar day on or after the index date.

    ``patients`` holds ``patient_num`` and ``admission_date`` (the index date);
    other columns are carried along.
    """
    spine = _on_calendar(patients, cal, F.col("admission_date"), F.lit(cal.last))
    return spine.withColumn(
        "days_since_admission", F.datediff("d", "admission_date").cast("int")
    ).withColumnRenamed("d", "calendar_date")


def inpatient_days(cohort: DataFrame, admissions: DataFrame, cal: Calendar) -> DataFrame:
    """Distinct (patient_num, d) calendar days covered by a stay that starts on
    or after the patient's index date; both ends included.  Stays with no
    discharge date or a discharge before admission cover no day."""
    index = broadcast_if_small(
        cohort.select("patient_num", F.col("admission_date").alias("index_date")),
        PATIENT_ROW_LIMIT,
        bound=cohort,
    )
    stays = (
        admissions.where(F.col("discharge_date").isNotNull())
        .where(F.col("discharge_date") >= F.col("admission_date"))
        .join(index, "patient_num")
        .where(F.col("admission_date") >= F.col("index_date"))
    )
    days = _on_calendar(stays, cal, F.col("admission_date"), F.col("discharge_date"))
    return days.select("patient_num", "d").distinct()


def stay_intervals(cohort: DataFrame, admissions: DataFrame, cal: Calendar) -> DataFrame:
    """Per patient, the hospital days as merged date intervals (``lo``..``hi``).

    Distinct stay days are grouped into runs of consecutive dates (a date
    minus its rank within the patient is constant along a run).  After the
    de-duplication a patient has at most one row per calendar day, so the
    per-patient window and the interval list are bounded by the calendar,
    however many stays the patient has.
    """
    days = inpatient_days(cohort, admissions, cal)
    rank = F.row_number().over(Window.partitionBy("patient_num").orderBy("d"))
    runs = days.withColumn("_run", F.date_sub("d", rank))
    merged = runs.groupBy("patient_num", "_run").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return merged.groupBy("patient_num").agg(F.collect_list(F.struct("lo", "hi")).alias("_stays"))


def in_hospital_days(
    cohort: DataFrame, admissions: DataFrame, cal: Calendar, patients: DataFrame | None = None
) -> DataFrame:
    """The spine of ``patients`` (default: cohort patients with a stay) with
    ``in_hospital`` 1 on days covered by a stay starting on or after the index date.

    The merged stay intervals are joined to the patients before the spine is
    exploded, so the patient-day rows are generated in place and never
    shuffled."""
    from .summary import summary_patients

    if patients is None:
        patients = summary_patients(cohort, admissions)
    with_stays = patients.join(stay_intervals(cohort, admissions, cal), "patient_num", "left")
    spine = patient_day_spine(with_stays, cal)
    covered = F.exists(
        F.coalesce(F.col("_stays"), F.array().cast("array<struct<lo:date,hi:date>>")),
        lambda i: (i["lo"] <= F.col("calendar_date")) & (F.col("calendar_date") <= i["hi"]),
    )
    return spine.withColumn("in_hospital", covered.cast("int")).drop("_stays")


def clinical_course(
    cohort: DataFrame, admissions: DataFrame, cal: Calendar, siteid: str
) -> DataFrame:
    """Dense course of every summary patient from the index date to the
    calendar's last day.  ``severe`` and ``deceased`` switch on at their event
    date and stay on; a severe patient without a date is severe from day 0."""
    days = in_hospital_days(cohort, admissions, cal)
    severe_from = F.coalesce(F.col("severe_date"), F.lit(DATE_SENTINEL).cast("date"))
    return days.select(
        F.lit(siteid).alias("siteid"),
        "patient_num",
        "days_since_admission",
        "calendar_date",
        F.col("in_hospital").cast("int").alias("in_hospital"),
        ((F.col("severe") == 1) & (F.col("calendar_date") >= severe_from)).cast("int").alias("severe"),
        F.coalesce(F.col("calendar_date") >= F.col("death_date"), F.lit(False)).cast("int").alias("deceased"),
    )


def clinical_course_inpatient(
    cohort: DataFrame, admissions: DataFrame, cal: Calendar, siteid: str
) -> DataFrame:
    """Sparse course: only hospital days, with the patient's ever-severe and
    ever-deceased flags on every row."""
    flags = broadcast_if_small(
        cohort.select(
            "patient_num",
            "admission_date",
            F.col("severe").cast("int").alias("severe"),
            F.col("death_date").isNotNull().cast("int").alias("deceased"),
        ),
        PATIENT_ROW_LIMIT,
        bound=cohort,
    )
    days = inpatient_days(cohort, admissions, cal).join(flags, "patient_num")
    return days.select(
        F.lit(siteid).alias("siteid"),
        "patient_num",
        F.datediff("d", "admission_date").cast("int").alias("days_since_admission"),
        F.col("d").alias("calendar_date"),
        F.lit(1).alias("in_hospital"),
        "severe",
        "deceased",
    )


def course_violations(dense: DataFrame, sparse: DataFrame) -> DataFrame:
    """Rows where the dense or sparse course breaks its own laws.

    ``flag_falls``: a dense severe or deceased flag drops from 1 to 0.
    ``sparse_not_dense``: a sparse day that is not a dense hospital day.
    ``dense_not_sparse``: a dense hospital day missing from the sparse course.
    The lag window is per patient and a patient has at most one row per
    calendar day, so each window partition is bounded by the calendar.
    """
    w = Window.partitionBy("patient_num").orderBy("days_since_admission")
    falls = (
        dense.select(
            "patient_num",
            "days_since_admission",
            "severe",
            "deceased",
            F.lag("severe").over(w).alias("_ps"),
            F.lag("deceased").over(w).alias("_pd"),
        )
        .where(
            ((F.col("_ps") == 1) & (F.col("severe") == 0))
            | ((F.col("_pd") == 1) & (F.col("deceased") == 0))
        )
        .select(F.lit("flag_falls").alias("rule"), "patient_num", "days_since_admission")
    )
    key = ["patient_num", "days_since_admission"]
    dense_in = dense.where(F.col("in_hospital") == 1).select(*key)
    sparse_keys = sparse.select(*key)
    sparse_not_dense = sparse_keys.join(dense_in, key, "left_anti").select(
        F.lit("sparse_not_dense").alias("rule"), *key
    )
    dense_not_sparse = dense_in.join(sparse_keys, key, "left_anti").select(
        F.lit("dense_not_sparse").alias("rule"), *key
    )
    return falls.unionByName(sparse_not_dense).unionByName(dense_not_sparse).distinct()


def daily_census(course: DataFrame) -> DataFrame:
    """Per calendar day of a dense course: patients followed, in hospital,
    severe and deceased.  Each day is one group; partial aggregation sums the
    rows map-side, so a day's group never reaches one task whole."""
    return course.groupBy("calendar_date").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("in_hospital").cast("bigint").alias("in_hospital"),
        F.sum("severe").cast("bigint").alias("severe"),
        F.sum("deceased").cast("bigint").alias("deceased"),
    )

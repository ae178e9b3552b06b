"""An extract's cohort, for sites that have no prepared one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import MAP_ROW_LIMIT, PATIENT_ROW_LIMIT, broadcast_if_small
from ..settings import SiteSettings
from .observations import procedure_conditions

POSITIVE_TEST = "covidpos"
"""The standard code of a positive test in the site's code map."""


def build_cohort(
    facts: DataFrame,
    admissions: DataFrame,
    code_map: DataFrame,
    settings: SiteSettings,
    days_before: int = 7,
    days_after: int = 14,
) -> DataFrame:
    """Patients admitted around their first positive test.

    The index date is the earliest admission from ``days_before`` days before to
    ``days_after`` days after the test.  A patient is severe with an intubation or
    ventilation procedure on the index date or later.  Returns patient_num, test_date,
    admission_date, severe and severe_date.
    """
    positive = code_map.where(F.col("code") == POSITIVE_TEST).select(F.col("local_code").alias("concept_cd")).distinct()
    tests = (
        facts.join(broadcast_if_small(positive, MAP_ROW_LIMIT), "concept_cd", "left_semi")
        .groupBy("patient_num")
        .agg(F.to_date(F.min("start_date")).alias("test_date"))
    )
    distance = F.date_diff("admission_date", "test_date")
    index = (
        admissions.select("patient_num", "admission_date")
        .join(broadcast_if_small(tests, PATIENT_ROW_LIMIT), "patient_num")
        .where(distance.between(-days_before, days_after))
        .groupBy("patient_num", "test_date")
        .agg(F.min("admission_date").alias("admission_date"))
    )
    listed = F.lit(False)
    for condition in procedure_conditions(F.col("concept_cd"), settings, "exact").values():
        listed = listed | condition
    severe = (
        facts.where(listed)
        .select("patient_num", F.to_date("start_date").alias("day"))
        .join(broadcast_if_small(index, PATIENT_ROW_LIMIT), "patient_num")
        .where(F.col("day") >= F.col("admission_date"))
        .groupBy("patient_num")
        .agg(F.min("day").alias("severe_date"))
    )
    return index.join(severe, "patient_num", "left").select(
        "patient_num", "test_date", "admission_date", F.col("severe_date").isNotNull().cast("int").alias("severe"), "severe_date"
    )

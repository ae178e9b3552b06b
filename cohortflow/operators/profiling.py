"""Profiles of the facts and the observations, for extending maps and for
review before sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import code_system
from ..functions.sizing import MAP_ROW_LIMIT, PATIENT_ROW_LIMIT, broadcast_if_small
from ..settings import LAB_LOOKBACK_DAYS

LAB_CODE_PREFIX = "LAB:"
"""Local lab codes carry this prefix."""



def _cohort_keys(cohort: DataFrame) -> DataFrame:
    return broadcast_if_small(cohort.select("patient_num").distinct(), PATIENT_ROW_LIMIT, bound=cohort)


def _code_volume() -> list:
    return [
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("patient_num").alias("patients"),
    ]


def unmapped_lab_codes(facts: DataFrame, cohort: DataFrame, lab_map: DataFrame) -> DataFrame:
    """Lab codes of cohort facts missing from the lab map, with their volume."""
    codes = broadcast_if_small(lab_map.select(F.col("local_lab_code").alias("concept_cd")).distinct(), MAP_ROW_LIMIT)
    f = (
        facts.select("patient_num", "concept_cd", "start_date", "nval_num")
        .where(F.col("concept_cd").startswith(LAB_CODE_PREFIX))
        .join(codes, "concept_cd", "left_anti")
        .join(_cohort_keys(cohort), "patient_num", "left_semi")
    )
    return f.groupBy("concept_cd").agg(
        *_code_volume(),
        F.count("nval_num").alias("numeric_rows"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def unmapped_med_codes(facts: DataFrame, cohort: DataFrame, med_map: DataFrame) -> DataFrame:
    """Codes of the medication code systems (text before the first ':' of the
    map's codes) in cohort facts that are missing from the medication map."""
    systems = broadcast_if_small(
        med_map.select(code_system(F.col("local_med_code")).alias("code_system"))
        .where(F.col("code_system").isNotNull())
        .distinct(),
        MAP_ROW_LIMIT,
    )
    codes = broadcast_if_small(med_map.select(F.col("local_med_code").alias("concept_cd")).distinct(), MAP_ROW_LIMIT)
    f = (
        facts.select("patient_num", "concept_cd", "start_date")
        .withColumn("code_system", code_system(F.col("concept_cd")))
        .join(systems, "code_system", "left_semi")
        .join(codes, "concept_cd", "left_anti")
        .join(_cohort_keys(cohort), "patient_num", "left_semi")
    )
    return f.groupBy("concept_cd", "code_system").agg(
        *_code_volume(),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def observation_concept_counts(observations: DataFrame) -> DataFrame:
    """Rows, patients and day range per (concept_type, concept_code)."""
    return observations.groupBy("concept_type", "concept_code").agg(
        F.count(F.lit(1)).alias("obs_rows"),
        F.countDistinct("patient_num").alias("patients"),
        F.min("days_since_admission").alias("first_day"),
        F.max("days_since_admission").alias("last_day"),
    )


SKETCH_LOG_SIZE = 14
"""Registers of a patient-count sketch, as a power of two: a typical error of 0.8%."""


def concept_patients_approx(facts: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per concept code: the estimated number of distinct patients and the exact row count.

    One sketch per code, merged map-side, so frequent codes cost no shuffle of their
    rows.  The sketch lists its first patients one by one, so small counts are exact.
    """
    return facts.groupBy("concept_cd").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("patient_num", F.lit(log_size))), F.lit(0))
        .cast("double")
        .alias("est_patients"),
        F.count(F.lit(1)).alias("est_rows"),
    )


def lab_reading_dispositions(
    facts: DataFrame, cohort: DataFrame, lab_map: DataFrame, lookback_days: int = LAB_LOOKBACK_DAYS
) -> DataFrame:
    """Per LOINC code, how many cohort readings the daily means use and why
    the others are left out (first reason that applies)."""
    targets = broadcast_if_small(
        lab_map.distinct().select(F.col("local_lab_code").alias("concept_cd"), "loinc", "scale_factor"),
        MAP_ROW_LIMIT,
    )
    index = broadcast_if_small(
        cohort.select("patient_num", F.col("admission_date").alias("_index")), PATIENT_ROW_LIMIT, bound=cohort
    )
    f = (
        facts.select("patient_num", "concept_cd", "start_date", "nval_num")
        .join(targets, "concept_cd")
        .join(index, "patient_num")
    )
    day = F.datediff(F.to_date("start_date"), F.col("_index"))
    disposition = (
        F.when(day < -lookback_days, "too_old")
        .when(F.col("nval_num").isNull(), "null_value")
        .when(F.col("nval_num") < 0, "negative")
        .when(F.col("scale_factor").isNull(), "null_factor")
        .otherwise("used")
    )
    return f.groupBy("loinc", disposition.alias("disposition")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def lab_factor_check(facts: DataFrame, lab_map: DataFrame) -> DataFrame:
    """Compare each local code's readings with those of the other codes of its LOINC code.

    ``suggested_factor`` is the power of ten that brings the code's median closest to that
    of the others, by ratio.  Medians are exact: readings are first counted by value, so
    the many repeats of common values are never collected.
    """
    entries = lab_map.select("loinc", "local_lab_code", "scale_factor").distinct()
    codes = broadcast_if_small(entries.select(F.col("local_lab_code").alias("concept_cd")).distinct(), MAP_ROW_LIMIT)
    values = (
        facts.where("nval_num > 0")
        .join(codes, "concept_cd", "left_semi")
        .groupBy(F.col("concept_cd").alias("code"), F.col("nval_num").alias("reading"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = _medians(values.select("code", "reading", "n"), ["code"], "reading").withColumnRenamed("median", "local_median")
    factors = entries.where("scale_factor is not null").select("loinc", F.col("local_lab_code").alias("code"), "scale_factor")
    standard = values.join(broadcast_if_small(factors, MAP_ROW_LIMIT), "code").select(
        "loinc", "code", (F.col("reading") * F.col("scale_factor")).alias("reading"), "n"
    )
    pairs = entries.select("loinc", "local_lab_code").distinct()
    others = standard.join(broadcast_if_small(pairs, MAP_ROW_LIMIT), "loinc").where("code != local_lab_code")
    others = _medians(others, ["loinc", "local_lab_code"], "reading").drop("readings").withColumnRenamed("median", "other_median")
    ratio = F.log10(F.col("other_median") / F.col("local_median"))
    # Powers as text give exactly the double that the decimal stands for.
    suggested = F.concat(F.lit("1E"), F.round(ratio).cast("int").cast("string")).cast("double")
    agrees = F.when(F.col("suggested_factor").isNotNull(), F.coalesce(F.col("scale_factor").cast("double") == F.col("suggested_factor"), F.lit(False)))
    return (
        entries.join(own, F.col("local_lab_code") == F.col("code"), "left")
        .join(others, ["loinc", "local_lab_code"], "left")
        .withColumn("suggested_factor", suggested)
        .select(
            "loinc", "local_lab_code", "scale_factor", F.coalesce("readings", F.lit(0)).alias("readings"),
            "local_median", "other_median", "suggested_factor", agrees.cast("int").alias("agrees"),
        )
    )


def _medians(counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """readings and exact median of values that come with their number ``n``."""
    order = Window.partitionBy(*keys).orderBy(value).rangeBetween(Window.unboundedPreceding, 0)
    merged = counted.groupBy(*keys, value).agg(F.sum("n").alias("n"))
    placed = merged.withColumn("upto", F.sum("n").over(order)).withColumn("readings", F.sum("n").over(Window.partitionBy(*keys)))
    low, high = F.floor((F.col("readings") + 1) / 2), F.floor(F.col("readings") / 2) + 1
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    middle = F.min(F.when(holds(low), F.col(value))).cast("double") + F.min(F.when(holds(high), F.col(value))).cast("double")
    return placed.groupBy(*keys).agg(F.max("readings").alias("readings"), (middle / 2).alias("median"))

"""What each daily load of facts changes in the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import SiteSettings
from .observations import KEY, observation_candidates


def refresh_counts(
    facts: DataFrame, cohort: DataFrame, settings: SiteSettings, med_map: DataFrame, lab_map: DataFrame
) -> DataFrame:
    """Per load, the facts it adds, the observation rows they feed and those rows' patients.

    A load is all facts imported on one day; facts without an import time form one load
    whose date is NULL.  ``facts`` has ``import_date`` besides the fact columns.
    """
    dated = facts.withColumn("load_date", F.to_date("import_date"))
    added = dated.groupBy("load_date").agg(F.count(F.lit(1)).alias("facts_added"))
    fed = observation_candidates(dated, cohort, settings, med_map, lab_map, carry=("load_date",))
    per_patient = (
        fed.select("load_date", *KEY)
        .distinct()
        .groupBy("load_date", "patient_num")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rebuilt = per_patient.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("patients_affected"), F.sum("rows").alias("rows_rebuilt")
    )
    none = F.lit(0).cast("bigint")
    return (
        added.select("load_date", "facts_added", none.alias("patients_affected"), none.alias("rows_rebuilt"))
        .unionByName(rebuilt.select("load_date", none.alias("facts_added"), "patients_affected", "rows_rebuilt"))
        .groupBy("load_date")
        .agg(*[F.sum(c).alias(c) for c in ("facts_added", "patients_affected", "rows_rebuilt")])
    )

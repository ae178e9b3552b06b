"""CSV deliveries of several sites come together without losing or changing a value."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.operators.course import calendar, clinical_course
from cohortflow.operators.observations import patient_observations
from cohortflow.operators.summary import patient_summary
from cohortflow.plans.pooling import PoolingError, pool_extracts
from cohortflow.sinks.files import write_csv_files

from . import fixtures as X


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_two_sites_pool_into_equal_tables(spark):
    fx = X.frames(spark)
    one = {
        "patient_summary": patient_summary(fx["cohort"], fx["admissions"], fx["demographics"], "A", 1, X.AS_OF),
        "clinical_course": clinical_course(fx["cohort"], fx["admissions"], calendar(fx["date_list"]), "A"),
        "patient_observations": patient_observations(
            fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"]
        ).withColumn("siteid", F.lit("A")),
    }
    # made-up values that are hard to carry in a CSV file
    race = F.when(F.col("patient_num") == 2, 'a,"b"\n c ').when(F.col("patient_num") == 10, "").otherwise(F.col("race"))
    one["patient_summary"] = one["patient_summary"].withColumn("race", race)
    two = {name: df.withColumn("siteid", F.lit("B")) for name, df in one.items()}
    two["patient_observations"] = two["patient_observations"].limit(0)
    folders = {site: write_csv_files(spark, tables, _scratch())[0] for site, tables in (("A", one), ("B", two))}
    counts = {(r.siteid, r.output_table): (r.row_count, r.patients) for r in pool_extracts(spark, folders, "Pool", _scratch() + "/p").collect()}
    assert counts[("A", "patient_summary")] == counts[("B", "patient_summary")] == (3, 3)
    assert counts[("B", "patient_observations")] == (0, 0)
    for name in one:
        pooled = spark.table("Pool" + schemas.OUTPUT_FILE_NAMES[name])
        both = one[name].unionByName(two[name]).select(*pooled.columns)
        assert pooled.exceptAll(both).isEmpty() and both.exceptAll(pooled).isEmpty(), name
        assert [f.dataType for f in pooled.schema] == [f.dataType for f in schemas.OUTPUT_SCHEMAS[name]]
    with pytest.raises(PoolingError, match="more than once"):
        pool_extracts(spark, {"A": folders["A"], "again": folders["A"]}, "Pool", _scratch() + "/p")

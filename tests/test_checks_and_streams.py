"""Checks find the defects they are for; the fact stream equals the batch query."""

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortflow import queries, schemas
from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.operators import checks as Q
from cohortflow.sources.inputs_load import OPEN_FILES_SETTING, load_inputs
from cohortflow.sources.site import read_config, read_site_maps, site_settings
from cohortflow.sources.tables import read_inputs
from cohortflow.streaming import observations_stream as S

from . import fixtures as X


def test_primary_key_check_finds_repeats(spark):
    cohort = spark.createDataFrame(X.COHORT + X.COHORT[:1], schemas.COHORT)
    rows = Q.check_primary_key({"covid_cohort": cohort}).collect()
    assert [(r.checked_table, r.key_text, r.occurrences) for r in rows] == [("covid_cohort", "2", 2)]


def test_repeated_days_of_a_course_are_found_in_runs(spark):
    days = [(p, d) for p in (1, 2, None) for d in range(-20, 300)]
    again = [(1, -17), (1, -17), (2, 0), (2, 299), (None, 16), (3, None), (3, None), (4, None)]
    course = spark.createDataFrame(days + again, "patient_num bigint, days_since_admission int")
    found = {(r.key_text, r.occurrences) for r in Q.check_primary_key({"clinical_course": course}).collect()}
    assert found == {("1|-17", 3), ("2|0", 2), ("2|299", 2), ("|16", 2), ("3|", 2)}
    # A group per day would hold all days in memory.
    groups = Q._dense_counts(course, ["patient_num", "days_since_admission"], "days_since_admission")
    assert groups.count() < len(days) / 10


def test_loading_inputs_does_not_sort_them(spark, sf001, monkeypatch):
    files = []

    def parquet(writer, *args, write=DataFrameWriter.parquet, **options):
        files.append(int(spark.conf.get(OPEN_FILES_SETTING)))
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(OPEN_FILES_SETTING)
    load_inputs(spark, sf001, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "inputs"))
    # With two open files a task writes kept and quarantined rows as they come.
    assert len(files) == len(schemas.INPUT_TABLES) and min(files) >= 2
    assert spark.conf.get(OPEN_FILES_SETTING) == before


def test_not_null_check_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (2, dt.date(2020, 1, 1))], "patient_num bigint, last_discharge_date date")
    rows = {(r.column_name, r.null_count) for r in Q.check_not_null({"patient_summary": df}).collect()}
    assert rows == {("patient_num", 0), ("last_discharge_date", 1)}


def test_type_bounds_check(spark):
    long_code = "X" * 51
    df = spark.createDataFrame(
        [("S", 1, 0, "DIAG-ICD10", long_code, "1.5"), ("S", 2, 0, "LAB-LOINC", "a", "12345678901234.5")],
        "siteid string, patient_num bigint, days_since_admission int, concept_type string, concept_code string, value string",
    ).withColumn("value", F.col("value").cast("decimal(20,5)"))
    rows = {(r.column_name, r.patient_num) for r in Q.check_type_bounds({"patient_observations": df}).collect()}
    assert rows == {("concept_code", 1), ("value", 2)}


def test_config_check(spark, data_root):
    config = read_config(spark, os.path.join(data_root, "sf0.001"))
    assert tuple(Q.check_config(config).first()) == (1, 0, 1)
    bad = config.withColumn("obfuscation_blur", F.lit(3))
    assert tuple(Q.check_config(bad.unionByName(config)).first()) == (2, 1, 0)


def test_mapping_check_reports_each_kind(spark):
    mapping = spark.createDataFrame(
        [(1, 100), (1, 101), (2, 200), (3, 200)], "patient_num bigint, study_num bigint"
    )
    patients = spark.createDataFrame([(1,), (2,), (3,), (4,)], "patient_num bigint")
    rows = {tuple(r) for r in Q.check_mapping(mapping, patients).collect()}
    assert rows == {("unmapped", 4, 0), ("two_study_nums", 1, 2), ("shared_study_num", 200, 2)}


def test_stream_with_late_files_and_restart_equals_batch(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    raw = spark.read.parquet(os.path.join(root, "observation_fact.parquet"))
    cuts = [dt.datetime(2020, 6, 1), dt.datetime(2021, 1, 1), dt.datetime(2021, 7, 1)]
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.col("import_date") >= timestamp_ntz_literal(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("import_date") < timestamp_ntz_literal(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(landing, f"load={i}"))
    inputs = read_inputs(spark, root)
    maps = read_site_maps(spark, root)
    settings = site_settings(read_config(spark, root))
    paths = S.StreamPaths.under(os.path.join(scratch, "stream"))

    def run(pattern):
        facts = S.fact_stream(spark, pattern, files_per_batch=1)
        S.run_to_end(S.start_observations_stream(
            facts, inputs.cohort, settings, maps.med_map, maps.lab_map, paths))

    # first two loads, then a restart that sees all four
    run(os.path.join(landing, "load=[01]", "*.parquet"))
    partial = S.current_observations(spark, paths, settings.siteid).count()
    run(os.path.join(landing, "load=*", "*.parquet"))
    run(os.path.join(landing, "load=*", "*.parquet"))
    streamed = S.current_observations(spark, paths, settings.siteid)
    batch = queries.patient_observations(spark, root)
    assert partial < batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_approximate_patient_counts_stay_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    approx = queries.concept_patients_approx(spark, root)
    facts = read_inputs(spark, root).facts
    exact = facts.groupBy("concept_cd").agg(
        F.countDistinct("patient_num").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    joined = approx.join(exact, "concept_cd", "full_outer").collect()
    assert all(r.est_rows == r.rows for r in joined)
    assert all(abs(r.est_patients - r.n) <= 0.05 * r.n for r in joined)
    assert all(r.est_patients == 1.0 for r in joined if r.n == 1)

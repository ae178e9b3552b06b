"""Saved tables and CSV files read back exactly; the plans have the intended shape."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from cohortflow import queries
from cohortflow.operators import observations as O
from cohortflow.plans.extract import run_extract
from cohortflow.schemas import OUTPUT_FILE_NAMES
from cohortflow.settings import ExtractOptions
from cohortflow.sinks.files import save_tables, write_csv_files

from . import fixtures as X


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_saved_tables_read_back(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = queries._ctx(spark, root)
    outputs = c.outputs(mapping="identity")
    counts = {r.saved_table: r.rows for r in save_tables(spark, outputs, "T1", _scratch()).collect()}
    for name, df in outputs.items():
        saved = "T1" + OUTPUT_FILE_NAMES[name]
        table = spark.table(saved)
        assert counts[saved] == df.count()
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in df.schema]
        assert table.exceptAll(df).count() == 0 and df.exceptAll(table).count() == 0


def test_csv_files_read_back_in_order(spark):
    fx = X.frames(spark)
    obs = O.patient_observations(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    # a made-up code with a comma and a quote, to exercise quoting
    odd = spark.createDataFrame(
        [("TEST", 5, 0, "DIAG-ICD10", 'A,"B', None)], obs.schema
    ).withColumn("value", F.lit("-999").cast("decimal(18,5)"))
    table = obs.unionByName(odd)
    folder, counts = write_csv_files(spark, {"patient_observations": table}, _scratch())
    assert counts.first().rows == 10
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "LocalPatientObservations", "part-*"))):
        with open(part) as fh:
            lines.extend(fh.read().splitlines())
    assert lines[0] == "siteid,patient_num,days_since_admission,concept_type,concept_code,value"
    assert lines[1] == "TEST,2,0,DIAG-ICD10,J12,-999.00000"
    assert lines[2] == "TEST,2,-365,DIAG-ICD9,250,-999.00000"
    assert len(lines) == 11 + len(glob.glob(os.path.join(folder, "LocalPatientObservations", "part-*"))) - 1
    back = spark.read.option("header", True).option("escape", '"').csv(
        os.path.join(folder, "LocalPatientObservations")
    )
    assert 'A,"B' in {r.concept_code for r in back.collect()}


def test_extract_refuses_a_bad_config(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = queries._ctx(spark, root)
    two_rows = c.config.unionByName(c.config)
    try:
        run_extract(spark, c.inputs, c.maps, two_rows, ExtractOptions(as_of=queries.AS_OF), _scratch())
    except ValueError as error:
        assert "one row" in str(error)
    else:
        raise AssertionError("a two-row configuration must be refused")


def test_extract_publishes_no_real_patient_number(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = queries._ctx(spark, root)
    options = ExtractOptions(as_of=queries.AS_OF, secret="t", save_prefix="T2")
    result = run_extract(spark, c.inputs, c.maps, c.config, options, _scratch())
    real = c.inputs.cohort.select("patient_num")
    for name in ("patient_summary", "clinical_course", "patient_observations"):
        assert spark.table(result.tables[name]).join(real, "patient_num", "left_semi").count() == 0
    assert result.checks.where("passed = 0").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_observation_plan_scans_facts_once(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    plan = _plan(queries.patient_observations(spark, root))
    assert plan.count("observation_fact.parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_no_cartesian_or_nested_loop_join(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for name in ("clinical_course", "clinical_course_inpatient", "patient_observations", "mapping_random"):
        plan = _plan(getattr(queries, name)(spark, root))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_upstream_tables_are_saved_unchanged(spark):
    from cohortflow.sinks.files import save_upstream_tables

    # made-up daily counts standing in for an upstream aggregate table
    daily = spark.createDataFrame(
        [("TEST", "2020-04-01", 3, 1), ("TEST", "2020-04-02", 4, 2)],
        "siteid string, calendar_date string, cumulative_patients_all int, severe int",
    )
    counts = save_upstream_tables(spark, {"DailyCounts": daily, "Labs": None}, "U1", _scratch())
    assert [tuple(r) for r in counts.collect()] == [("U1DailyCounts", 2)]
    back = spark.table("U1DailyCounts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily.collect()))


def test_extract_saves_given_upstream_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = queries._ctx(spark, root)
    # made-up upstream aggregate rows
    labs = spark.createDataFrame([("TEST", "1988-5", 3)], "siteid string, loinc string, num_patients int")
    options = ExtractOptions(as_of=queries.AS_OF, secret="t", save_prefix="T3", output_as_csv=False)
    run_extract(spark, c.inputs, c.maps, c.config, options, _scratch(), upstream={"Labs": labs})
    assert [tuple(r) for r in spark.table("T3Labs").collect()] == [("TEST", "1988-5", 3)]

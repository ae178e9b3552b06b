"""One mistyped lab value must not stop an extract; lookbacks can be set per run."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cohortflow import queries
from cohortflow.operators import checks as Q
from cohortflow.operators import observations as O
from cohortflow.plans.extract import run_extract
from cohortflow.settings import ExtractOptions
from cohortflow.sources.tables import Inputs


def _context_with_huge_reading(spark, data_root):
    """The smallest tables with a made-up reading of 900,000,000,000 of a code with factor 1,000."""
    c = queries._ctx(spark, f"{data_root}/sf0.001")
    code = c.maps.lab_map.where("scale_factor = 1000").first()["local_lab_code"]
    patient = c.patients().join(c.inputs.cohort, "patient_num", "left_semi").agg(F.min("patient_num")).first()[0]
    index = c.inputs.cohort.where(F.col("patient_num") == patient).first()["admission_date"]
    row = c.inputs.facts.limit(1).select(
        *[
            {
                "patient_num": F.lit(patient).cast("bigint"),
                "concept_cd": F.lit(code),
                "start_date": F.lit(index + dt.timedelta(days=400)).cast("timestamp_ntz"),
                "nval_num": F.lit("900000000000").cast("decimal(18,5)"),
            }
            .get(name, F.col(name))
            .alias(name)
            for name in c.inputs.facts.columns
        ]
    )
    tables = {name: getattr(c.inputs, name) for name in ("cohort", "admissions", "demographics", "date_list")}
    c.inputs = Inputs(facts=c.inputs.facts.unionByName(row), **tables)
    return c, patient


def test_a_value_too_large_is_reported_and_left_out(spark, data_root):
    before = queries._ctx(spark, f"{data_root}/sf0.001").observations()
    c, patient = _context_with_huge_reading(spark, data_root)
    after = c.observations()
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    findings = Q.check_type_bounds({"patient_observations": _wide(c)}).where("column_name = 'value'").collect()
    assert [(r.patient_num, r.bad_value) for r in findings] == [(patient, "900000000000000.00000")]


def _wide(c):
    spec = O.ObservationSpec(value_type=O.WIDE)
    return O.observations(c.inputs.facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map, spec)


def test_extract_goes_on_and_counts_the_value(spark, data_root):
    c, _ = _context_with_huge_reading(spark, data_root)
    options = ExtractOptions(as_of=queries.AS_OF, mapping="identity", save_prefix="V1", output_as_csv=False)
    result = run_extract(spark, c.inputs, c.maps, c.config, options, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = {r.check_name: (r.findings, r.passed) for r in result.checks.collect()}
    too_wide = Q.check_type_bounds(c.outputs(mapping="identity")).count()
    assert found["check_type_bounds"][0] > too_wide and found["check_primary_key"] == (0, 1)
    saved = spark.table(result.tables["patient_observations"])
    assert dict(saved.dtypes)["value"] == "decimal(18,5)"
    assert saved.count() == c.observations().count()
    nulls = Q.check_not_null({n: spark.table(t) for n, t in result.tables.items()}).agg(F.sum("null_count")).first()[0]
    assert found["check_not_null"][0] == nulls


def test_lookbacks_of_a_run_are_used(spark, data_root):
    c = queries._ctx(spark, f"{data_root}/sf0.001")
    options = ExtractOptions(as_of=queries.AS_OF, mapping="identity", lookbacks={"diagnosis": 10, "lab": 5})
    rows = queries.build_outputs(c.inputs, c.maps, c.settings, options)["patient_observations"]
    first = {r.kind: r.day for r in rows.groupBy(F.substring("concept_type", 1, 3).alias("kind")).agg(F.min("days_since_admission").alias("day")).collect()}
    assert -10 <= first["DIA"] < 0 and -5 <= first["LAB"] < 0 and first["MED"] < -10


def test_write_checks_of_an_empty_table(spark):
    check = Q.WriteChecks("empty")
    check.watch(spark.createDataFrame([], "siteid string, value decimal(38,5)")).write.parquet(
        tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    )
    assert check.counts == {"rows": 0, "nulls": 0, "too_wide": 0}

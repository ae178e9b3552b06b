"""Exports keep every value, means are exact, and large inputs spread over tasks."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cohortflow.functions import sizing
from cohortflow.functions.decimals import WIDE, rounded_mean, scaled_product
from cohortflow.operators import observations as O
from cohortflow.operators.checks import check_primary_key, check_type_bounds
from cohortflow.operators.profiling import concept_patients_approx
from cohortflow.sinks.files import current_csv_files, save_table, write_csv_files

from . import fixtures as X

OBSERVATION = (
    "siteid string, patient_num bigint, days_since_admission int, concept_type string, concept_code string, value decimal(18,5)"
)


def test_csv_export_reads_back_equal_and_in_order(spark):
    # Made-up codes with all that CSV can damage.
    codes = ["", None, 'a"b', "a,b", "line\nbreak", "  outer blanks ", "plain"]
    rows = [("S", p, 0, "T", codes[p % len(codes)], Decimal(p) if p % 5 else None) for p in range(1, 200)]
    table = spark.createDataFrame(rows, OBSERVATION).repartition(5)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Small partitions stay apart, as large ones do.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    for _ in range(2):
        folder, counts = write_csv_files(spark, {"patient_observations": table}, target)
        assert [tuple(r) for r in counts.collect()] == [("LocalPatientObservations", 199)]
        assert current_csv_files(spark, target).endswith(os.path.basename(folder))
    spark.conf.unset(merging)
    files = f"{folder}/LocalPatientObservations"
    assert len([f for f in os.listdir(files) if f.startswith("part-")]) >= 3
    back = spark.read.schema(OBSERVATION).csv(
        files, header=True, escape='"', multiLine=True, nullValue="-",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    in_order = back.orderBy(F.col("_metadata.file_name"), F.monotonically_increasing_id()).collect()
    assert [tuple(r) for r in in_order] == sorted(rows, key=lambda r: r[1])


def test_means_are_exact_up_to_the_widest_readings(spark):
    cases = [
        ("912345678901.12345", "1", "912345678901.12345"),
        ("9999999999999.99999", "1", "9999999999999.99999"),
        ("184467440738", "1000", "184467440738000.00000"),
        ("-0.00005", "0.1", "-0.00001"),
        ("0", "1", "0.00000"),
    ]
    for value, factor, expected in cases:
        one = spark.range(1).select(
            scaled_product(F.lit(value).cast("decimal(18,5)"), F.lit(factor).cast("decimal(18,6)")).alias("s"),
            F.lit(1).cast("bigint").alias("n"),
        )
        assert one.select(rounded_mean("s", "n", WIDE)).first()[0] == Decimal(expected)


def test_values_beyond_the_declared_width_are_reported(spark):
    wide = spark.createDataFrame([(7, Decimal("184467440738000.00000"), "x" * 51), (8, Decimal(1), "y")], f"patient_num bigint, value {WIDE}, concept_code string")
    found = {tuple(r) for r in check_type_bounds({"patient_observations": wide}).collect()}
    assert found == {
        ("patient_observations", "value", 7, "184467440738000.00000"),
        ("patient_observations", "concept_code", 7, "x" * 51),
    }


def test_patient_counts_come_from_one_scan(spark):
    facts = spark.range(120_000).select(F.lit("often").alias("concept_cd"), F.col("id").alias("patient_num")).unionByName(
        spark.range(5).select(F.lit("once").alias("concept_cd"), F.lit(3).cast("bigint").alias("patient_num"))
    )
    found = {r.concept_cd: r for r in concept_patients_approx(facts).collect()}
    assert found["once"].est_patients == 1 and found["once"].est_rows == 5
    assert abs(found["often"].est_patients / 120_000 - 1) < 0.05


def test_a_patient_with_many_facts_is_split_where_the_cohort_is_shuffled(spark, monkeypatch):
    fx = X.frames(spark)
    args = (fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    expected = sorted(map(tuple, O.patient_observations(*args).collect()))
    monkeypatch.setattr(O, "fits", lambda *_: False)
    split = O.patient_observations(*args)
    assert sorted(map(tuple, split.collect())) == expected
    assert "_share" in split._jdf.queryExecution().optimizedPlan().toString()


def test_tables_switch_to_new_data_under_a_qualified_name(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for run in (1, 2):
        save_table(spark, spark.range(run), "default.P9Numbers", f"{root}/{run}")
        assert spark.table("default.P9Numbers").count() == run


def test_repeated_keys_are_listed(spark):
    table = spark.createDataFrame([("S", 1, 2), ("S", 1, 3), ("S", 4, 5)], "siteid string, patient_num bigint, study_num bigint")
    assert sum(1 for _ in check_primary_key({"patient_mapping": table.union(table)}).collect()) > 0

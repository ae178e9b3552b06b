"""The hand-checked case: summary, courses, observations, mapping, rekey."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import course as C
from cohortflow.operators import identity as I
from cohortflow.operators import observations as O
from cohortflow.operators import summary as P
from cohortflow.operators.checks import check_mapping
from cohortflow.sinks.csv_lines import csv_lines

from . import fixtures as X


@pytest.fixture(scope="module")
def fx(spark):
    return X.frames(spark)


def summary(fx, include_race=1, as_of=X.AS_OF, rounding="calendar"):
    return P.patient_summary(
        fx["cohort"], fx["admissions"], fx["demographics"], "TEST", include_race, as_of, rounding
    )


def test_summary_lines(fx):
    lines = csv_lines(summary(fx), "patient_summary").where("i between 0 and 3").orderBy("i")
    assert [r.line for r in lines.collect()] == [
        "patient_num,admission_date,days_since_admission,last_discharge_date,still_in_hospital,"
        "severe_date,severe,death_date,deceased,sex,age_group,race,race_collected",
        "2,2020-04-01,9,2020-04-09,0,2020-04-03,1,1900-01-01,0,female,26to49,white,1",
        "10,2020-04-05,5,1900-01-01,1,1900-01-01,0,1900-01-01,0,male,50to69,other,1",
        "30,2020-04-07,3,2020-04-09,0,1900-01-01,1,2020-04-09,1,other,other,other,1",
    ]
    last = csv_lines(summary(fx), "patient_summary").agg(F.max("i")).first()[0]
    assert last == 4


def test_summary_without_race(fx):
    rows = summary(fx, include_race=0).select("race", "race_collected").distinct().collect()
    assert [tuple(r) for r in rows] == [("other", 0)]


def test_nearest_rounding(fx):
    rows = summary(fx, as_of=dt.datetime(2020, 4, 10, 12, 0), rounding="nearest")
    got = {r.patient_num: r.days_since_admission for r in rows.collect()}
    assert got == {2: 10, 10: 6, 30: 4}


def _digits(df, col):
    out = {}
    for r in df.orderBy("patient_num", "days_since_admission").collect():
        out.setdefault(r.patient_num, []).append(str(r[col]))
    return {k: "".join(v) for k, v in out.items()}


def test_dense_course(fx):
    cal = C.calendar(fx["date_list"])
    dense = C.clinical_course(fx["cohort"], fx["admissions"], cal, "TEST")
    assert dense.count() == 20
    assert _digits(dense, "in_hospital") == {2: "1111000110", 10: "001111", 30: "1110"}
    assert _digits(dense, "severe") == {2: "0011111111", 10: "000000", 30: "1111"}
    assert _digits(dense, "deceased") == {2: "0000000000", 10: "000000", 30: "0011"}


def test_sparse_course(fx):
    cal = C.calendar(fx["date_list"])
    sparse = C.clinical_course_inpatient(fx["cohort"], fx["admissions"], cal, "TEST")
    rows = sparse.orderBy("patient_num", "days_since_admission").collect()
    assert len(rows) == 13
    days = {}
    for r in rows:
        days.setdefault(r.patient_num, []).append(r.days_since_admission)
        assert r.in_hospital == 1
    assert days == {2: [0, 1, 2, 3, 7, 8], 10: [2, 3, 4, 5], 30: [0, 1, 2]}
    flags = {(r.patient_num, r.severe, r.deceased) for r in rows}
    assert flags == {(2, 1, 0), (10, 0, 0), (30, 1, 1)}


EXPECTED_OBSERVATIONS = {
    (2, 0, "DIAG-ICD10", "J12", Decimal("-999.00000")),
    (2, -365, "DIAG-ICD9", "250", Decimal("-999.00000")),
    (2, -1, "MED-CLASS", "ACEI", Decimal("-999.00000")),
    (2, 1, "LAB-LOINC", "1988-5", Decimal("17.50000")),
    (2, -60, "LAB-LOINC", "1988-5", Decimal("0.00000")),
    (2, 2, "PROC-ICD9", "96.71", Decimal("-999.00000")),
    (2, 2, "PROC-ICD10", "5A0945Z", Decimal("-999.00000")),
    (30, 0, "PROC-ICD10", "0BH17EZ", Decimal("-999.00000")),
    (40, 0, "DIAG-ICD10", "U07", Decimal("-999.00000")),
}


def observations(fx, procedures="exact"):
    return O.patient_observations(
        fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"], procedures
    )


def test_observations(fx):
    rows = observations(fx).collect()
    assert len(rows) == 9
    assert {tuple(r)[1:] for r in rows} == EXPECTED_OBSERVATIONS
    assert {r.siteid for r in rows} == {"TEST"}


def test_single_scan_equals_union(fx):
    single = O.observations(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    union = O.union_of_branches(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, union.collect()))


def test_regex_procedures_keep_lookalikes(fx):
    rows = O.procedures_regex(fx["facts"], fx["cohort"], X.SETTINGS).collect()
    codes = {(r.concept_type, r.concept_code) for r in rows}
    assert codes == {
        ("PROC-ICD9", "96.71"),
        ("PROC-ICD9", "96.712"),
        ("PROC-ICD10", "5A0945Z"),
        ("PROC-ICD10", "0BH17EZ"),
    }


def test_random_mapping_and_rekey(fx):
    patients = P.summary_patients(fx["cohort"], fx["admissions"])
    mapping = I.mapping_random(patients, X.SECRET, "TEST")
    assert {(r.patient_num, r.study_num) for r in mapping.collect()} == {(10, 1), (30, 2), (2, 3)}
    rekeyed = I.rekey(observations(fx), mapping)
    rows = rekeyed.collect()
    assert len(rows) == 8
    assert {r.patient_num for r in rows} <= {1, 2, 3}
    findings = check_mapping(mapping, patients.select("patient_num").union(observations(fx).select("patient_num")))
    assert [tuple(r) for r in findings.collect()] == [("unmapped", 40, 0)]


def test_rekey_error_mode(fx, spark):
    patients = P.summary_patients(fx["cohort"], fx["admissions"])
    mapping = I.mapping_random(patients, X.SECRET, "TEST")
    with pytest.raises(Exception):
        I.rekey(observations(fx), mapping, on_unmapped="error").collect()

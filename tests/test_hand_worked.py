"""Small jobs against rows worked out by hand; all rows are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from cohortflow import schemas
from cohortflow.operators.course import calendar, clinical_course, daily_census
from cohortflow.operators.identity import mapping_crosswalk
from cohortflow.operators.profiling import unmapped_lab_codes, unmapped_med_codes
from cohortflow.operators.summary import demographics_standardized
from cohortflow.sinks.csv_lines import WITH_AND_WITHOUT_SITEID, csv_lines

from . import fixtures as X


def test_crosswalk_takes_only_ids_written_exactly_like_the_number(spark):
    rows = [
        ("2", "MRN", 501, "P", "A"),
        ("2", "OTHER", 501, "P", "A"),  # the same pair from a second source
        ("10", "MRN", 502, "P", "A"),
        ("10", "MRN", 503, "P", "A"),  # a second study number
        ("030", "MRN", 504, "P", "A"),
        (None, "MRN", 505, "P", "A"),
    ]
    crosswalk = spark.createDataFrame(rows, schemas.CROSSWALK)
    out = mapping_crosswalk(X.frames(spark)["cohort"], crosswalk, "S")
    assert sorted(map(tuple, out.collect())) == [("S", 2, 501), ("S", 10, 502), ("S", 10, 503)]


def test_census_counts_each_day(spark):
    fx = X.frames(spark)
    census = daily_census(clinical_course(fx["cohort"], fx["admissions"], calendar(fx["date_list"]), "S"))
    got = {r.calendar_date.day: (r.patients, r.in_hospital, r.severe, r.deceased) for r in census.collect()}
    assert len(got) == 10
    assert got[1] == (1, 1, 0, 0)
    assert got[3] == (1, 1, 1, 0)
    # patient 10's first stay starts before the index date and doesn't count
    assert got[5] == (2, 0, 1, 0)
    assert got[7] == (3, 2, 2, 0)
    assert got[9] == (3, 3, 2, 1)


def test_local_values_become_the_smallest_standard_code(spark):
    people = spark.createDataFrame([(1, "F", "26to49", "W"), (2, "x", None, None)], schemas.DEMOGRAPHICS)
    codes = spark.createDataFrame([("sex:f", "F"), ("race:z", "W"), ("race:a", "W")], schemas.CODE_MAP)
    out = demographics_standardized(people, codes)
    assert sorted(map(tuple, out.collect())) == [(1, "sex:f", "26to49", "race:a"), (2, "x", None, None)]


def test_mapping_lines_start_with_a_header_and_end_with_an_empty_line(spark):
    mapping = spark.createDataFrame([("S", 10, 7), ("S", 2, 8)], schemas.PATIENT_MAPPING)
    lines = csv_lines(mapping, "patient_mapping", WITH_AND_WITHOUT_SITEID).where("with_siteid = 1").orderBy("i")
    assert [r.line for r in lines.collect()] == ["siteid,patient_num,study_num", "S,2,8", "S,10,7", ""]


def test_codes_missing_from_the_maps_are_reported_with_their_volume(spark):
    early, late = datetime(2019, 5, 1), datetime(2021, 2, 3, 4, 5)
    rows = [
        (1, "LAB:NEW", late, Decimal(7)),
        (1, "LAB:NEW", late, Decimal(7)),  # repeated rows count
        (2, "LAB:NEW", early, None),
        (3, "LAB:NEW", early, Decimal(1)),  # not in the cohort
        (1, "LAB:OLD", early, Decimal(1)),
        (1, "lab:NEW", early, Decimal(1)),
        (2, "RXNORM:9", late, None),
        (2, "RXNORM:1", late, None),
        (2, "OTHER:9", late, None),
        (2, None, late, None),
    ]
    facts = spark.createDataFrame(rows, "patient_num long, concept_cd string, start_date timestamp_ntz, nval_num decimal(18,5)")
    cohort = spark.createDataFrame([(1,), (2,), (2,)], "patient_num long")
    labs = spark.createDataFrame([("LAB:OLD",), (None,)], "local_lab_code string")
    meds = spark.createDataFrame([("RXNORM:1",), (None,)], "local_med_code string")
    assert list(map(tuple, unmapped_lab_codes(facts, cohort, labs).collect())) == [("LAB:NEW", 3, 2, 2, early, late)]
    assert list(map(tuple, unmapped_med_codes(facts, cohort, meds).collect())) == [("RXNORM:9", "RXNORM", 1, 1, late, late)]

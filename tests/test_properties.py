"""Laws the outputs must keep, checked on the small tables and on random stays."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cohortflow import queries, schemas
from cohortflow.functions.numbering import number_rows
from cohortflow.operators import course as C
from cohortflow.operators import identity as I
from cohortflow.operators import observations as O
from cohortflow.operators.checks import check_primary_key
from cohortflow.sources.site import read_site_maps, read_config, site_settings
from cohortflow.sources.tables import read_inputs


def test_mapping_is_a_bijection_whatever_the_partitioning(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    inputs = read_inputs(spark, root)
    patients = inputs.cohort.join(inputs.admissions, "patient_num", "left_semi")
    a = I.mapping_random(patients, "s1")
    b = I.mapping_random(patients.repartition(7, "admission_date"), "s1")
    rows = {(r.patient_num, r.study_num) for r in a.collect()}
    assert rows == {(r.patient_num, r.study_num) for r in b.collect()}
    n = patients.count()
    assert sorted(s for _, s in rows) == list(range(1, n + 1))
    # the order does not follow the patient numbers
    by_patient = [s for _, s in sorted(rows)]
    assert by_patient != sorted(by_patient)
    c = I.mapping_random(patients, "s2")
    assert rows != {(r.patient_num, r.study_num) for r in c.collect()}


def test_numbering_restarts_per_group(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("k")
    ).repartition(5)
    out = number_rows(df, ["k"], position="p", group="g").collect()
    for g in range(3):
        rows = sorted((r.p, r.k) for r in out if r.g == g)
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [k for _, k in rows] == sorted(k for _, k in rows)


def test_course_laws_on_small_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    assert queries.course_consistency_check(spark, root).count() == 0


def test_output_keys_are_unique(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    assert queries.check_primary_key(spark, root).where("checked_table <> 'covid_cohort'").count() == 0


def test_rekey_emits_only_study_numbers(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rekeyed = queries.rekey_outputs(spark, root)
    inputs = read_inputs(spark, root)
    real = inputs.cohort.select("patient_num")
    n = inputs.cohort.join(inputs.admissions, "patient_num", "left_semi").count()
    assert rekeyed.join(real, "patient_num", "left_semi").count() == 0
    assert rekeyed.agg(F.max("patient_num")).first()[0] <= n


def test_single_scan_equals_union_on_small_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    inputs = read_inputs(spark, root)
    maps = read_site_maps(spark, root)
    settings_ = site_settings(read_config(spark, root))
    single = O.observations(inputs.facts, inputs.cohort, settings_, maps.med_map, maps.lab_map)
    union = O.union_of_branches(inputs.facts, inputs.cohort, settings_, maps.med_map, maps.lab_map)
    assert single.exceptAll(union).count() == 0 and union.exceptAll(single).count() == 0


stays = st.lists(
    st.tuples(st.integers(1, 4), st.integers(-5, 15), st.integers(-3, 10)), min_size=0, max_size=12
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(stays=stays, gap=st.integers(0, 9))
def test_random_stays_keep_the_course_laws(spark, stays, gap):
    start = dt.date(2020, 4, 1)
    cohort = spark.createDataFrame(
        [(p, start + dt.timedelta(days=p), p % 2, None, None) for p in range(1, 5)], schemas.COHORT
    )
    admissions = spark.createDataFrame(
        [(p, start + dt.timedelta(days=a), start + dt.timedelta(days=a + length)) for p, a, length in stays]
        or [(9, start, start)],
        schemas.ADMISSIONS,
    )
    days = [(start + dt.timedelta(days=i),) for i in range(20) if i != gap] + [(start,)]
    cal = C.calendar(spark.createDataFrame(days, schemas.DATE_LIST))
    dense = C.clinical_course(cohort, admissions, cal, "T")
    sparse = C.clinical_course_inpatient(cohort, admissions, cal, "T")
    assert C.course_violations(dense, sparse).count() == 0
    keys = check_primary_key({"clinical_course": dense})
    assert keys.count() == 0
    # brute force: a day is a hospital day when a stay from the index date on covers it
    expected = set()
    index = {p: start + dt.timedelta(days=p) for p in range(1, 5)}
    calendar_days = {d for (d,) in days}
    for p, a, length in stays:
        lo, hi = start + dt.timedelta(days=a), start + dt.timedelta(days=a + length)
        if lo >= index[p]:
            d = lo
            while d <= hi:
                if d in calendar_days:
                    expected.add((p, (d - index[p]).days))
                d += dt.timedelta(days=1)
    got = {(r.patient_num, r.days_since_admission) for r in sparse.collect()}
    assert got == expected

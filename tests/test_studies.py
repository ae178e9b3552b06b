"""Study tables against rows worked out by hand; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from cohortflow import schemas
from cohortflow.operators import observations as O
from cohortflow.operators import studies as T
from cohortflow.operators.load_counts import refresh_counts
from cohortflow.operators.summary import patient_summary
from pyspark.sql import functions as F

from . import fixtures as X


def D(month, day):
    return dt.date(2020, month, day)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_episodes_merge_stays_that_overlap_repeat_or_adjoin(spark):
    cohort = spark.createDataFrame([(1, D(4, 1), 0, None, None), (2, D(4, 1), 0, None, None)], schemas.COHORT)
    stays = [
        (1, D(3, 30), D(4, 20)),  # starts before the index date
        (1, D(4, 1), D(4, 9)),
        (1, D(4, 2), D(4, 3)),
        (1, D(4, 2), D(4, 3)),
        (1, D(4, 10), D(4, 11)),
        (1, D(4, 13), D(4, 13)),
        (1, D(4, 14), None),
        (1, D(4, 15), D(4, 14)),
        (2, D(4, 5), None),
        (3, D(4, 5), D(4, 6)),  # not in the cohort
    ]
    out = T.hospital_episodes(cohort, spark.createDataFrame(stays, schemas.ADMISSIONS))
    assert _rows(out) == [(1, 1, D(4, 1), D(4, 11), 11, 0, None), (1, 2, D(4, 13), D(4, 13), 1, 12, 1)]


def test_quartiles_lie_between_neighbouring_values(spark):
    cohort = spark.createDataFrame([(p, D(4, 1), int(p == 9), None, None) for p in range(1, 10)], schemas.COHORT)
    values = [(1, 10), (2, 20), (3, 20), (4, 100), (9, 7)]
    means = spark.createDataFrame(
        [(p, -1, "LAB-LOINC", "2160-0", Decimal(v)) for p, v in values],
        "patient_num bigint, days_since_admission int, concept_type string, concept_code string, value decimal(18,5)",
    )
    out = T.lab_trajectories(means, cohort).select(
        "concept_code", "severe", "days_since_admission", "patients", "q25", "median", "q75"
    )
    assert _rows(out) == [("2160-0", 0, -1, 4, 17.5, 20.0, 40.0), ("2160-0", 1, -1, 1, 7.0, 7.0, 7.0)]


def test_characteristics_count_patients_once_and_only_earlier_concepts(spark):
    fx = X.frames(spark)
    summary = patient_summary(fx["cohort"], fx["admissions"], fx["demographics"], "TEST", 1, X.AS_OF)
    observed = O.observations(
        fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], spec=O.only(O.DIAG_ICD9, O.DIAG_ICD10, O.MED_CLASS)
    )
    out = T.cohort_characteristics(summary, observed)
    got = {(r.severe, r.characteristic, r.level): (r.patients, r.share) for r in out.collect()}
    assert got[(1, "sex", "female")] == (1, 0.5)
    assert got[(1, "sex", "other")] == (1, 0.5)
    assert got[(0, "still_in_hospital", "1")] == (1, 1.0)
    assert got[(1, "DIAG-ICD9", "250")] == (1, 0.5)  # 365 days before the index date
    assert (1, "DIAG-ICD10", "J12") not in got  # seen on the index date only


def test_load_counts_cover_every_observation(spark):
    fx = X.frames(spark)
    imported = F.when(F.col("concept_cd").startswith("LAB:"), F.lit("2020-04-09")).cast("timestamp_ntz")
    facts = fx["facts"].withColumn("import_date", imported)
    out = refresh_counts(facts, fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    got = {r.load_date: (r.facts_added, r.patients_affected, r.rows_rebuilt) for r in out.collect()}
    batch = O.patient_observations(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    labs = batch.where("concept_type = 'LAB-LOINC'")
    others = batch.where("concept_type <> 'LAB-LOINC'")
    n_labs = sum(f[1].startswith("LAB:") for f in X.FACTS)

    def expected(n, rows):
        return (n, rows.select("patient_num").distinct().count(), rows.count())

    assert got == {D(4, 9): expected(n_labs, labs), None: expected(len(X.FACTS) - n_labs, others)}

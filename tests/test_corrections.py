"""Corrected and withdrawn facts change the saved observations as worked out by hand."""

import datetime as dt
import tempfile

import pytest

from cohortflow import schemas
from cohortflow.plans import corrections as C
from cohortflow.sources.site import SiteMaps

from . import fixtures as X

FACTS = "encounter_num bigint, patient_num bigint, concept_cd string, start_date timestamp_ntz, nval_num decimal(18,5)"


def test_corrections_by_hand(spark, monkeypatch):
    day = dt.datetime(2021, 3, 1, 9)
    cohort = spark.createDataFrame([(2, day.date(), 0, None, None), (3, day.date(), 0, None, None)], schemas.COHORT)
    fx = X.frames(spark)
    lab = fx["lab_map"].where("scale_factor = 1").first()
    maps = SiteMaps(fx["code_map"] if "code_map" in fx else None, fx["med_map"], fx["lab_map"].where(f"local_lab_code = '{lab.local_lab_code}'"))

    def facts(*rows):
        from decimal import Decimal

        return spark.createDataFrame([(e, p, c, day, None if v is None else Decimal(v)) for e, p, c, v in rows], FACTS)

    def encounters(*numbers):
        return spark.createDataFrame([(n,) for n in numbers], "encounter_num bigint")

    code, state = lab.local_lab_code, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (cohort, maps, X.SETTINGS)

    def apply(load, rows, numbers=None):
        changed = C.apply_load(spark, state, load, facts(*rows), numbers and encounters(*numbers), *args)
        values = lambda v: None if v is None else float(v)
        return sorted((r.patient_num, r.concept_type[:4], r.change, values(r.old_value), values(r.new_value)) for r in changed.collect())

    first = [(10, 2, code, 4), (11, 2, code, 8), (11, 2, "ICD10:J12", None), (12, 2, "ICD10:J12", None), (13, 3, code, 1)]
    assert apply("a", first) == [(2, "DIAG", "added", None, -999), (2, "LAB-", "added", None, 6), (3, "LAB-", "added", None, 1)]
    # Encounter 11 loses its diagnosis, which 12 still supports, and has a new reading.
    assert apply("b", [(11, 2, code, 10)], [11]) == [(2, "LAB-", "changed", 6, 7)]
    assert apply("b", [(11, 2, code, 10)], [11]) == [(2, "LAB-", "changed", 6, 7)]  # arrives twice
    # A stop before the version is complete leaves the saved table as it was.
    with monkeypatch.context() as patch:
        patch.setattr(C, "observation_changes", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply("c", [(12, 3, code, 3)], [12, 13])
    assert {(r.patient_num, float(r.value)) for r in C.saved_observations(spark, state).collect()} == {(2, -999), (2, 7), (3, 1)}
    # Encounter 12 moves to patient 3 with another fact; 13 is withdrawn.
    assert apply("c", [(12, 3, code, 3)], [12, 13]) == [(2, "DIAG", "removed", -999, None), (3, "LAB-", "changed", 1, 3)]
    with pytest.raises(ValueError, match="first load"):
        apply("d", first)


def test_the_study_secret_shows_in_no_plan(spark):
    from cohortflow.operators.identity import mapping_random

    patients = spark.createDataFrame([(i,) for i in range(50)], "patient_num bigint")
    mapping = mapping_random(patients, "s3cr3t-of-the-test")
    assert sorted(r.study_num for r in mapping.collect()) == list(range(1, 51))
    assert "s3cr3t" not in mapping._jdf.queryExecution().toString()

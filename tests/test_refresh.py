"""The daily refresh merges loads into the same tables a full rebuild gives."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.operators import observations as O
from cohortflow.plans.refresh import published, refresh_extract
from cohortflow.sources.site import SiteMaps

from . import fixtures as X


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_loads_equal_one_rebuild_and_reruns_change_nothing(spark):
    fx = X.frames(spark)
    maps = SiteMaps(code_map=None, med_map=fx["med_map"], lab_map=fx["lab_map"])
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    first = spark.createDataFrame(X.FACTS[:10], schemas.FACTS)
    second = spark.createDataFrame(X.FACTS[10:], schemas.FACTS)
    args = (fx["cohort"], fx["admissions"], fx["demographics"], fx["date_list"], maps, X.SETTINGS)
    refresh_extract(spark, state, "day1", first, *args, X.AS_OF - dt.timedelta(days=1))
    counts = refresh_extract(spark, state, "day2", second, *args, X.AS_OF)
    batch = O.patient_observations(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    assert _same(published(spark, state, "patient_observations"), batch)
    again = refresh_extract(spark, state, "day2", second, *args, X.AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))
    assert _same(published(spark, state, "patient_observations"), batch)
    summary = published(spark, state, "patient_summary")
    assert {r.patient_num: r.days_since_admission for r in summary.collect()} == {2: 9, 10: 5, 30: 3}


def test_a_changed_index_date_recomputes_that_patient(spark):
    fx = X.frames(spark)
    maps = SiteMaps(code_map=None, med_map=fx["med_map"], lab_map=fx["lab_map"])
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    args = (fx["admissions"], fx["demographics"], fx["date_list"], maps, X.SETTINGS)
    refresh_extract(spark, state, "day1", fx["facts"], fx["cohort"], *args, X.AS_OF)
    # patient 40's index date moves one day earlier; no new facts arrive
    moved = fx["cohort"].withColumn(
        "admission_date",
        F.when(F.col("patient_num") == 40, F.lit(dt.date(2020, 4, 7))).otherwise(F.col("admission_date")),
    )
    empty = spark.createDataFrame([], schemas.FACTS)
    refresh_extract(spark, state, "day2", empty, moved, *args, X.AS_OF)
    batch = O.patient_observations(fx["facts"], moved, X.SETTINGS, fx["med_map"], fx["lab_map"])
    got = published(spark, state, "patient_observations")
    assert _same(got, batch)
    assert got.where("patient_num = 40").first().days_since_admission == 1


class Stopped(Exception):
    """Stands for a run that ends before it publishes."""


def test_a_stopped_publish_is_made_good_by_the_next_load(spark, monkeypatch):
    fx = X.frames(spark)
    maps = SiteMaps(code_map=None, med_map=fx["med_map"], lab_map=fx["lab_map"])
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    args = (fx["cohort"], fx["admissions"], fx["demographics"], fx["date_list"], maps, X.SETTINGS, X.AS_OF)
    loads = [spark.createDataFrame(part, schemas.FACTS) for part in (X.FACTS[:6], X.FACTS[6:12], X.FACTS[12:])]
    refresh_extract(spark, state, "2020-04-08", loads[0], *args)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr("cohortflow.plans.refresh.patient_summary", stop)
        with pytest.raises(Stopped):
            refresh_extract(spark, state, "2020-04-09", loads[1], *args)
    refresh_extract(spark, state, "2020-04-10", loads[2], *args)
    batch = O.patient_observations(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    assert _same(published(spark, state, "patient_observations"), batch)


def test_a_code_mapped_later_brings_its_history(spark):
    fx = X.frames(spark)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    tables = (fx["cohort"], fx["admissions"], fx["demographics"], fx["date_list"])
    fewer = SiteMaps(None, fx["med_map"].limit(0), fx["lab_map"].where("local_lab_code <> 'LAB:B'"))
    refresh_extract(spark, state, "day1", fx["facts"], *tables, fewer, X.SETTINGS, X.AS_OF)
    maps = SiteMaps(None, fx["med_map"], fx["lab_map"])
    empty = spark.createDataFrame([], schemas.FACTS)
    refresh_extract(spark, state, "day2", empty, *tables, maps, X.SETTINGS, X.AS_OF)
    batch = O.patient_observations(fx["facts"], fx["cohort"], X.SETTINGS, fx["med_map"], fx["lab_map"])
    assert _same(published(spark, state, "patient_observations"), batch)

"""A named run that was stopped goes on after its finished steps."""

import os
import tempfile

import pytest

from cohortflow import queries
from cohortflow.plans import extract
from cohortflow.settings import ExtractOptions


def test_a_stopped_run_is_continued(spark, data_root, monkeypatch):
    c = queries._ctx(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    options = ExtractOptions(as_of=queries.AS_OF, mapping="crosswalk", save_prefix="J1")

    def run(**changes):
        chosen = ExtractOptions(**{**options.__dict__, **changes})
        return extract.run_extract(spark, c.inputs, c.maps, c.config, chosen, root, run="monday")

    point, watch = extract.point_tables, extract.Q.WriteChecks.watch

    def stops(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(extract, "point_tables", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.setattr(extract, "point_tables", point)
    written = []
    monkeypatch.setattr(extract.Q.WriteChecks, "watch", lambda self, df: written.append(self.table) or watch(self, df))
    resumed = run()
    assert written == []  # all four outputs were finished before the stop
    again = run()
    assert again.csv_folder == resumed.csv_folder and again.staged == resumed.staged
    with pytest.raises(ValueError, match="other options"):
        run(procedures="regex")

    whole = extract.run_extract(
        spark, c.inputs, c.maps, c.config, ExtractOptions(**{**options.__dict__, "save_prefix": "J2"}),
        tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    )
    for name in extract.OUTPUTS:
        a, b = spark.table(resumed.tables[name]), spark.table(whole.tables[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sorted(map(tuple, resumed.checks.collect())) == sorted(map(tuple, whole.checks.collect()))

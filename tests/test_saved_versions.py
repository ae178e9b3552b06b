"""All saved tables show one version, also when a run stops between two of them."""

import tempfile

import pytest

from cohortflow.sinks import files


def _tables(spark, n):
    """Made-up outputs whose rows all carry the number ``n``."""
    return {
        "patient_summary": spark.createDataFrame([("S", n, i) for i in range(3)], "siteid string, patient_num bigint, severe int"),
        "patient_mapping": spark.createDataFrame([("S", n, n)], "siteid string, patient_num bigint, study_num bigint"),
    }


def _shown(spark):
    names = ("W1LocalPatientSummary", "W1LocalPatientMapping")
    return [{r.patient_num for r in spark.table(name).select("patient_num").collect()} for name in names]


def _save(spark, tables):
    return files.save_tables(spark, tables, "W1", tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_a_stopped_run_leaves_one_version(spark, monkeypatch):
    # A table saved in the earlier form, one folder for each table, is taken over.
    spark.createDataFrame([(0,)], "patient_num bigint").write.saveAsTable("W1LocalPatientMapping")
    assert {r.saved_table: r.rows for r in _save(spark, _tables(spark, 1)).collect()} == {
        "W1LocalPatientSummary": 3,
        "W1LocalPatientMapping": 1,
    }
    assert _shown(spark) == [{1}, {1}]
    add = files._add_version

    def stops_at_mapping(spark, name, *rest):
        if name.endswith("Mapping"):
            raise RuntimeError("stopped")
        return add(spark, name, *rest)

    monkeypatch.setattr(files, "_add_version", stops_at_mapping)
    with pytest.raises(RuntimeError, match="stopped"):
        _save(spark, _tables(spark, 2))
    assert _shown(spark) == [{1}, {1}]
    monkeypatch.setattr(files, "_add_version", add)
    _save(spark, _tables(spark, 3))
    assert _shown(spark) == [{3}, {3}]


def test_changed_columns_make_a_new_view(spark):
    tables = _tables(spark, 4)
    _save(spark, tables)
    tables["patient_summary"] = tables["patient_summary"].withColumnRenamed("severe", "deceased")
    _save(spark, tables)
    assert spark.table("W1LocalPatientSummary").columns == ["siteid", "patient_num", "deceased"]
    assert _shown(spark) == [{4}, {4}]


def test_reads_open_only_the_current_version(spark):
    _save(spark, _tables(spark, 5))
    _save(spark, _tables(spark, 6))
    table = spark.table("W1LocalPatientSummary")
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(version" in plan

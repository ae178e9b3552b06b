"""Streamed observations and exports equal the batch results before, during and after merges."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortflow import queries
from cohortflow.operators import identity as I
from cohortflow.plans.extract import stage_outputs
from cohortflow.sinks.files import current_csv_files
from cohortflow.streaming import export_stream as E
from cohortflow.streaming import observations_stream as S


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _landed(spark, root, parts=4):
    """The facts dealt into several files, as a site would receive them."""
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    facts = spark.read.parquet(os.path.join(root, "observation_fact.parquet"))
    share = F.pmod(F.xxhash64("patient_num", "concept_cd", "start_date", "instance_num"), F.lit(parts))
    for i in range(parts):
        facts.where(share == i).coalesce(1).write.parquet(f"{folder}/load={i}")
    return folder


def _run(spark, c, paths, pattern):
    facts = S.fact_stream(spark, pattern, files_per_batch=1)
    return S.start_observations_stream(facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map, paths)


def test_merged_sums_replace_the_history(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = queries._ctx(spark, root)
    landing = _landed(spark, root)
    paths = S.StreamPaths.under(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert S.committed_files(spark, paths) == [] and not S.merge_candidates(spark, paths, after=1)
    assert S.current_observations(spark, paths).count() == 0
    S.run_to_end(_run(spark, c, paths, f"{landing}/load=[01]/*.parquet"))
    before = S.current_observations(spark, paths, c.siteid).collect()
    assert not S.merge_candidates(spark, paths, after=1000)
    assert S.merge_candidates(spark, paths, after=1)
    assert sorted(S.current_observations(spark, paths, c.siteid).collect()) == sorted(before)
    # A merge that stopped before its log entry leaves files that no read uses.
    spark.createDataFrame([], S.CANDIDATES).write.parquet(f"{paths.merged}/sums/99999999-stopped")
    S.run_to_end(_run(spark, c, paths, f"{landing}/load=*/*.parquet"))
    assert _same(S.current_observations(spark, paths, c.siteid), c.observations())
    assert S.merge_candidates(spark, paths, after=1)
    assert _same(S.current_observations(spark, paths, c.siteid), c.observations())
    merged = {f for f in S.current_observations(spark, paths).inputFiles() if "/candidates/" in f}
    assert not merged  # reads no longer open the merged files


def test_exports_follow_the_stream(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    c = queries._ctx(spark, root)
    outputs = c.outputs(mapping="identity")
    mapping = I.prepared_mapping(outputs["patient_mapping"])
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fixed = stage_outputs(spark, {n: outputs[n] for n in ("patient_summary", "clinical_course", "patient_mapping")}, f"{scratch}/fixed")
    landing = _landed(spark, root)
    paths = S.StreamPaths.under(f"{scratch}/stream")
    args = (spark, paths, fixed, mapping, c.siteid, f"{scratch}/csv/sets")

    counts = E.keep_exports_current(_run(spark, c, paths, f"{landing}/load=[01]/*.parquet"), *args, every_seconds=2)
    first = {r.file_table: r.rows for r in counts.collect()}
    early = current_csv_files(spark, f"{scratch}/csv/sets")
    counts = E.keep_exports_current(_run(spark, c, paths, f"{landing}/load=*/*.parquet"), *args, every_seconds=2)
    last = {r.file_table: r.rows for r in counts.collect()}
    folder = current_csv_files(spark, f"{scratch}/csv/sets")
    assert folder != early and first["LocalPatientObservations"] < last["LocalPatientObservations"]
    expected = I.rekey(c.observations(), mapping, prepared=True)
    back = spark.read.csv(f"{folder}/LocalPatientObservations", header=True, schema=expected.schema)
    assert _same(back, expected) and last["LocalPatientObservations"] == expected.count()
    assert last["LocalPatientSummary"] == fixed["patient_summary"].count()
    # Nothing new: a restart leaves the newest set as it is.
    E.keep_exports_current(_run(spark, c, paths, f"{landing}/load=*/*.parquet"), *args, every_seconds=2)
    assert current_csv_files(spark, f"{scratch}/csv/sets") == folder

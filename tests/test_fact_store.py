"""Facts stored by patient are joined to a large cohort where they are."""

import os
import re
import tempfile

from cohortflow import queries
from cohortflow.operators import observations as O
from cohortflow.sources.fact_store import store_facts


def test_stored_facts_are_not_shuffled_for_the_join(spark, data_root, monkeypatch):
    c = queries._ctx(spark, os.path.join(data_root, "sf0.001"))
    expected = c.observations()
    facts = store_facts(c.inputs.facts, "stored_facts", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts", buckets=8)
    monkeypatch.setattr(O, "fits", lambda source, limit: False)  # a cohort too large to broadcast
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = O.patient_observations(facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        candidates = O.observation_candidates(facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map)
        plan = candidates._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the cohort's side is dealt out anew.
    exchanged = re.findall(r"Exchange hashpartitioning\(patient_num#\d+L, patient_share#\d+, \d+\)", plan)
    assert len(exchanged) == 1 and "SortMergeJoin" in plan

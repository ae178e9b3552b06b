"""The stages take effect and leave columns that they don't need as they were."""

import os
import tempfile

import corpus_pipeline as P

CLASHING = ("score", "predicted", "n_replaced", "domain", "n_tokens", "epoch", "label", "row")


def test_stages_work_and_keep_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = P.read(spark, folder, "documents")
    extra = [f"concat('{name}-', doc_id) AS {name}" for name in CLASHING]
    # Made-up documents: an exact copy, a text with an address, and texts without words.
    text = docs.where("length(text) > 500").first()["text"]
    odd = [(900_001, text), (900_002, text), (900_003, f"{text} Write to jane.roe@corp-mail.com today."), (900_004, None), (900_005, "")]
    made = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("doc_id", "text", "'en' lang", "'src1' source", "length(text) n_chars")
    docs = docs.unionByName(made.select(*[made[f.name].cast(f.dataType).alias(f.name) for f in docs.schema]))
    docs = P.keep(docs.selectExpr("*", *extra), "test-documents")
    counts = [docs.count()]
    for name, stage in P.STAGES[:-1]:
        after = P.keep(stage(spark, docs, folder), "test-stage")
        assert after.schema.names == docs.schema.names, name
        assert after.where(" OR ".join(f"NOT {c} <=> concat('{c}-', doc_id)" for c in CLASHING)).isEmpty(), name
        counts.append(after.count())
        if name == "near duplicates":
            assert after.where("doc_id IN (900001, 900002, 900003)").count() <= 1
            assert counts[-1] < counts[-2]
        if name == "personal data":
            assert counts[-1] == counts[-2] and after.where("text LIKE '%jane.roe@%'").isEmpty()
        docs = after
    assert 0 < counts[1] < counts[0]  # the classifier rejects some
    packed = P.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "labels"):
        P.read(spark, os.path.join(data_root, "sf0.001"), name).where("false").write.parquet(f"{folder}/{name}.parquet")
    assert P.run(spark, folder).count() == 0

"""Corpus operators against plain Python on small rows, odd ones included."""

import io
import os
import time
import zlib
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import language_scores as language
from cohortflow.llm.context_mixing import Symbols, events_of, mixed_log10, place
from cohortflow.llm.host_rules import host_rates, text_measures
from cohortflow.llm.language_scores import language_scores
from cohortflow.llm.mixture import budgets, mixed
from cohortflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from cohortflow.llm.nearest_codes import nearest, sign_codes
from cohortflow.llm.packing import deal, packed
from cohortflow.llm.quality import quality_scores
from cohortflow.llm.surrogates import redraws, surrogate, with_surrogates
from cohortflow.llm.tables import keep
from cohortflow.llm.toxicity import SPEC, fit, swap_table, toxicity_scores
from cohortflow.llm.ngrams import Sample, indicator_rows, labelled_sample
from cohortflow.llm.url_rules import url_verdicts
from cohortflow.llm.words import SLAB_BYTES, word_hashes
from cohortflow.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, share string, row string, score string"
LONG = " ".join(f"w{i % 9000}" for i in range(30_000))
BASE = " ".join(f"tok{i}" for i in range(100))
# Made-up rows: missing values, empty and very long texts, repeats, and columns named
# like the operators' own.
ROWS = [
    (1, BASE, "en", "a", "x", "x", "x"),
    (2, BASE, "en", "a", "x", "x", "x"),
    (2, BASE, "en", "a", "x", "x", "x"),
    (3, BASE.replace("tok50", "other"), "en", "b", None, None, None),
    (4, "quite different words stand here", None, None, "x", "x", "x"),
    (5, "", "en", "b", "x", "x", "x"),
    (6, None, "en", "b", "x", "x", "x"),
    (None, "no id at all", "en", "a", "x", "x", "x"),
    (7, LONG, "en", "a", "x", "x", "x"),
    (8, " \n\t ", "en", "a", "x", "x", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_hashes_do_not_depend_on_slabs():
    texts = pa.array([None, "One  two", "", "x" * (SLAB_BYTES + 5) + " two", "été ONE"])
    hashes, offsets = word_hashes(texts)
    assert np.diff(offsets).tolist() == [0, 2, 0, 2, 2]
    assert hashes[0] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 4


def test_classifiers_score_every_row(spark, docs, empty):
    good = [(i, f"plain words number {i} stand in a calm line", 1) for i in range(100, 140)]
    poor = [(i, f"buy### now### idiot {i}", 0) for i in range(140, 180)]
    labelled = spark.createDataFrame(good + poor, "doc_id long, text string, label int")
    texts = docs.select("doc_id", "text").unionByName(labelled.select("doc_id", "text"))
    labels = labelled.select("doc_id", "label")
    scores = {r.doc_id: r for r in quality_scores(texts, labels).collect() if r.doc_id and r.doc_id >= 100}
    assert all(scores[i].predicted == (i < 140) for i in scores)
    toxic = toxicity_scores(texts, labels.withColumn("label", 1 - F.col("label")))
    assert toxic.count() == texts.count()
    assert all(r.predicted == (r.doc_id >= 140) for r in toxic.where("doc_id >= 100").collect())
    assert quality_scores(docs, labels.limit(0)).where("score = 0.5").count() == len(ROWS)
    assert toxicity_scores(empty, labels).count() == 0


def test_a_repeated_id_is_learned_once(spark):
    # Made-up texts; one id holds most rows.
    rows = [(1, f"text number {i}") for i in range(50)] + [(2, "another text"), (3, None)]
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, label int")
    assert len(labelled_sample(spark.createDataFrame(rows, "doc_id long, text string"), labels, SPEC, 10).rows) == 3


def test_naming_a_group_loses_its_weight():
    # Made-up sentences: one group is named mostly in abusive ones.
    texts = [f"muslim idiot {i}" for i in range(30)] + [f"christian idiot {i}" for i in range(3)]
    texts += [f"christian neighbour {i}" for i in range(30)] + [f"muslim neighbour {i}" for i in range(3)]
    y = np.array([1] * 33 + [0] * 33)
    rows = indicator_rows(pa.array(texts), SPEC)
    twins = indicator_rows(pa.array(texts), SPEC, swap_table([("muslim", "christian")]))
    gap = {}
    for penalty in (0.0, 5.0):
        model = fit(Sample(rows, y, np.ones(66), twins), penalty=penalty)
        a, b = model.probabilities(pa.array(["a muslim street", "a christian street"]))
        gap[penalty] = abs(a - b)
    assert gap[5.0] < 0.5 * gap[0.0]


def test_packing_covers_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer()).encode
    expected = {r[0]: np.array(encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4") for r in ROWS}
    pieces = packed(docs, tokenizer(), window=512).collect()
    for p in pieces:
        part = expected[p.doc_id][p.start : p.start + p.length]
        assert zlib.crc32(part.tobytes()) == p.ids_crc32 and len(expected[p.doc_id]) == p.doc_tokens
    assert sum(p.length for p in pieces) == sum(len(expected[r[0]]) for r in ROWS)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert packed(empty, tokenizer()).count() == 0


def test_near_duplicates_form_groups(docs, empty):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert found[1].n_copies == 3 and found[1].n_links == 1 and found[3].n_links == 1
    assert found[1].group_id == found[2].group_id == found[3].group_id != found[4].group_id
    assert found[5].class_id == found[6].class_id == found[8].class_id and found[4].n_links == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 5 and kept.where("doc_id in (1, 2, 3)").count() == 1
    assert near_duplicates(empty).count() == 0


def test_surrogates_keep_form_and_identity(spark, docs, empty):
    # Made-up personal data.
    texts = [(1, "Mail ann.b@mail.example.com, card 4539148803436467."), (2, "ann.b@mail.example.com at 10.1.2.3"), (3, "Charlotte Miller")]
    out = [r.text for r in with_surrogates(spark.createDataFrame(texts, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert "ann.b@" not in out[0] and out[0].split()[1].rstrip(",") == out[1].split()[0]
    assert "4539148803436467" not in out[0] and "10.1.2.3" not in out[1] and "Charlotte" not in out[2]
    back = with_surrogates(docs, "k")
    assert back.select(*docs.columns).exceptAll(docs).count() == 0 and back.count() == len(ROWS)
    assert with_surrogates(empty, "k").count() == 0


def test_names_and_numbers_of_many_forms_are_hidden(spark):
    # Made-up persons and numbers.
    texts = [
        ("John Smith wrote. Later Ms Miller met Charlotte Miller and Smith.", ["John", "Smith", "Miller", "Charlotte"]),
        ("Herr Xaver Huber, Name: Quirin Obermoser", ["Xaver", "Huber", "Quirin", "Obermoser"]),
        ("Tel. 06 12 34 56 78, 030 1234567, 612 345 678 or +49 30 1234567", ["06 12 34", "1234567", "345 678"]),
        ("Card 3782 822463 10005.", ["822463"]),
    ]
    kept = ["Will you mark the 1200 300 pages of 12.05.2021?", "In May the General Public read +1000 pages", "Roman law"]
    rows = [(i, t) for i, t in enumerate([t for t, _ in texts] + kept)]
    out = [r.text for r in with_surrogates(spark.createDataFrame(rows, "doc_id int, text string"), "k").orderBy("doc_id").collect()]
    for text, (_, hidden) in zip(out, texts):
        assert not [h for h in hidden if h in text], text
    assert out[len(texts):] == kept
    words = out[0].replace(".", "").split()
    # One person keeps one surname, with and without given name or title.
    assert words[1] == words[-1] and words[5] == words[8] and words[4] == "Ms"


def test_plans_of_surrogates_are_short(docs):
    # Spark's driver writes out every plan again and again.
    with redirect_stdout(io.StringIO()) as plan:
        with_surrogates(docs, "k").explain()
    assert len(plan.getvalue()) < 160_000


def test_colliding_surrogates_are_drawn_anew(spark):
    # Enough made-up addresses that some first surrogates coincide.
    found = spark.range(60_000).select(F.concat_ws(".", F.lit(11), *[F.pmod(F.shiftright("id", 8 * i), F.lit(256)) for i in range(3)]).alias("entity"))
    again = redraws(found, "k").withColumnRenamed("folded", "entity")
    drawn = found.join(F.broadcast(again), "entity", "left").select(surrogate(F.col("entity"), F.coalesce("attempt", F.lit(0)), "k").alias("v"))
    assert again.count() > 0 and drawn.distinct().count() == 60_000


def test_surrogates_differ_even_where_a_form_has_no_free_values(spark):
    # Made-up numbers: every value of this form occurs, so none is free.
    found = spark.range(10_000).select(F.format_string("+%04d", "id").alias("entity"))
    again = redraws(found, "k", most=2).withColumnRenamed("folded", "entity")
    drawn = found.join(again, "entity", "left").select(surrogate(F.col("entity"), F.coalesce("attempt", F.lit(0)), "k").alias("v"))
    assert drawn.distinct().count() == 10_000 and drawn.join(found, drawn.v == found.entity).count() == 0


def test_measures_and_host_rates(spark, docs, empty):
    for r in text_measures(docs.where("doc_id is not null")).collect():
        words = (next(x[1] for x in ROWS if x[0] == r.doc_id) or "").split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
    rows = [("big", i < 90) for i in range(100)] + [("tiny", True)] + [(f"h{i}", False) for i in range(40)] + [(None, True)]
    rates = {r.host: r.rate for r in host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert rates["tiny"] < rates["big"] and None not in rates
    assert text_measures(empty).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow")], "host string, path string, verdict string")
    urls = ["http://A.com/en/x?q", "http://b.a.com/en/", "http://www.a.com/en/1", "http://xa.com/en/", "http://a.com", None, "a.com/en/", "http://a.com/de"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(pages, rules, "none").collect()}
    assert found == {
        0: ("a.com/en/", "block"), 1: ("a.com/en/", "block"), 2: ("www.a.com/en/", "allow"), 3: ("com/", "allow"),
        4: (None, "none"), 5: (None, "none"), 6: (None, "none"), 7: ("com/", "allow"),
    }


def test_language_scores(docs, empty):
    found = language_scores(docs, F.coalesce(F.col("doc_id") != 4, F.lit(False))).collect()
    counts = Counter(w for r in ROWS if r[0] not in (4, None) for w in [*(r[1] or "").lower().split(), ""])
    total, size = sum(counts.values()), len(counts)
    assert len(found) == len(ROWS)
    for r in found:
        words = [*(next(x[1] for x in ROWS if x[0] == r.doc_id) or "").lower().split(), ""]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words)
        assert abs(base - r.base_score) < 1e-6 * abs(base) and r.n_tokens == len(words) and r.train_tokens == total
        assert r.score < 0
    assert language_scores(empty, F.lit(True)).count() == 0


def test_kept_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        names = disk.getAllFiles().mkString("\n").split("\n")
        return {n for n in names if "shuffle_" in n}

    before, setting = shuffled(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    kept = keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    assert len(kept.collect()) == 7
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
    ends = time.time() + 10
    while (left := shuffled() - before) and time.time() < ends:
        time.sleep(0.2)
    assert not left


def test_budget_goes_to_siblings_first(spark, docs, empty):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 1000), ("y", "c", 1000)], "domain string, source string, tokens long")
    weights = spark.createDataFrame([("x", None, 1.0), ("y", None, 1.0), ("x", "a", 1.0), ("x", "b", 1.0)], "domain string, source string, weight double")
    plan = {r.source: round(r.budget) for r in budgets(leaves, ["domain", "source"], 400, 1, weights=weights).collect()}
    assert plan == {"a": 10, "b": 190, "c": 200}
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    whole = mixed(docs, levels, max_epochs=1)
    assert whole.where("n_tokens > 0").count() == sum(1 for r in ROWS if (r[1] or "").split())
    assert mixed(empty, levels).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    values = np.random.default_rng(1).normal(size=(300, 64))
    values[100:140] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (None, values[0].tolist())]
    codes = sign_codes(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = {}
    for r in nearest(codes, F.col("id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    signs = values > 0
    assert found == {q: sorted((int((signs[q] != s).sum()), i) for i, s in enumerate(signs))[:5] for q in range(0, 300, 50)}


def test_mixed_predictions_are_a_distribution_and_learn_order():
    sizes = np.array([1, 3, 5, 8])
    symbols = np.concatenate([place(np.full(n, c), np.arange(n)) for c, n in enumerate(sizes)])
    known = Symbols(np.append(sizes * 100, np.zeros(28)), np.append(sizes, np.ones(28, dtype=np.int64)))
    rng = np.random.default_rng(3)
    # 300 contexts that each have one usual follower, and one context never seen.
    usual = rng.integers(len(symbols), size=301)
    context, symbol = (x.ravel() for x in np.meshgrid(np.arange(301), np.arange(len(symbols)), indexing="ij"))
    learned = np.where(symbol == usual[context], 50, rng.integers(2, size=len(symbol))) * (context < 300)
    outer = context.astype(np.uint64) // np.uint64(10)
    chances = 10 ** mixed_log10([outer, context.astype(np.uint64)], symbols[symbol], learned, known)
    assert np.abs(np.bincount(context, chances) - 1).max() < 1e-6
    # The usual follower is likelier than all other symbols together.
    assert np.median(chances[(symbol == usual[context]) & (context < 300)]) > 0.5


def test_language_scores_beat_word_frequencies_on_new_texts(spark, sf001):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_scores(spark.read.parquet(f"{sf001}/documents.parquet"), ~held_out).where(~F.col("trains"))
    r = scores.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert r.model / r.n > r.base / r.n + 0.1


def test_language_scores_code_few_texts_at_a_time(spark, monkeypatch):
    def bounded(part, steps, symbols, *rest):
        assert len(symbols) < 600_000, "the words of too many texts are in memory at once"
        return events_of(part, steps, symbols, *rest)

    monkeypatch.setattr(language, "events_of", bounded)
    text = " ".join(f"w{i * i % 37}" for i in range(50_000))
    texts = spark.createDataFrame([(i, text) for i in range(24)], "doc_id long, text string").coalesce(1)
    found = language_scores(texts, F.col("doc_id") > 1).collect()
    assert sorted(r.doc_id for r in found) == list(range(24))
    assert {r.n_tokens for r in found} == {50_001} and len({round(r.score, 3) for r in found}) == 1


def test_language_scores_keep_only_the_coded_texts(spark):
    root = Path(shared_dir(spark).removeprefix("file:")) / "cohortflow"

    def tables() -> set[Path]:
        return {p for p in root.glob("*/*") if p.is_dir()}

    before = tables()
    texts = spark.createDataFrame([(i, " ".join(f"w{i * k % 11}" for k in range(50))) for i in range(20)], "doc_id long, text string")
    scores = language_scores(texts, F.col("doc_id") > 3)
    assert {p.parent.name for p in tables() - before} == {"coded-texts", "numbered"}
    assert scores.count() == 20


def test_language_scores_of_a_single_text(spark):
    found = language_scores(spark.createDataFrame([(1, "one")], "doc_id long, text string"), F.lit(True)).collect()
    assert [(r.doc_id, r.n_tokens, r.n_known) for r in found] == [(1, 2, 2)] and found[0].score < 0


def test_windows_keep_the_mixture():
    # Made-up lengths: four sources, some documents far longer than a window.
    rng = np.random.default_rng(2)
    window, share = 4096, np.array([0.5, 0.3, 0.15, 0.05])
    lengths, sources = [], []
    for source, part in enumerate(share):
        own = np.minimum(rng.lognormal(6, 1.5, 40_000).astype(int) + 1, 60_000)
        own = own[: np.searchsorted(np.cumsum(own), part * 2_000_000)]
        lengths.append(own)
        sources.append(np.full(len(own), source))
    lengths, sources = np.concatenate(lengths), np.concatenate(sources)
    pieces = np.array(list(deal(lengths, sources, share, np.array([9e3, -9e3, 0, 0]), window)))
    sent = np.zeros((pieces[:, 3].max() + 1, len(share)))
    np.add.at(sent, (pieces[:, 3], sources[pieces[:, 0]]), pieces[:, 2])
    assert (sent[:-1].sum(axis=1) == window).all()
    full = sent[: int(len(sent) * 0.9)] / window
    assert np.abs(full - share).max() < 0.04
    assert np.bincount(pieces[:, 0], pieces[:, 2]).astype(int).tolist() == lengths.tolist()

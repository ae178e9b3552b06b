"""Vector links, token alignment and spelling groups against brute force."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import spelling, vector_duplicates
from cohortflow.llm.alignment import STRETCH, aligner, common_ends, token_alignment
from cohortflow.llm.spelling import spelling_variants
from cohortflow.llm.vector_duplicates import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<float>, label int, row string, root string, copies string"


def near_groups(seed=3, groups=60, width=24):
    """Made-up vectors: groups of near copies, some of them equal, in three labels."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(width)
        for member in range(rng.integers(1, 9) if g else 150):
            noise = 0 if member % 4 == 3 else 0.11
            rows.append((centre + noise * rng.standard_normal(width), g % 3))
    rng.shuffle(rows)
    return [(i, v.astype(np.float32).tolist(), label, "x", None, "y") for i, (v, label) in enumerate(rows)]


def linked_by_hand(rows, threshold=0.98):
    """n_links and component of every row, by comparing all pairs."""
    near = {i: set() for i in range(len(rows))}
    usable = [
        r[2] is not None and bool(r[1]) and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows
    ]
    units = [np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) if ok else None for r, ok in zip(rows, usable)]
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]):
                if units[i] @ units[j] >= threshold:
                    near[i].add(j)
                    near[j].add(i)
    component = {}
    for start in range(len(rows)):
        if start not in component:
            reached, todo = {start}, [start]
            while todo:
                new = near[todo.pop()] - reached
                reached |= new
                todo += new
            component |= dict.fromkeys(reached, min((rows[i][0] for i in reached if rows[i][0] is not None), default=None))
    return Counter((r[0], len(near[i]), component[i], r[0] == component[i]) for i, r in enumerate(rows))


@pytest.mark.parametrize("shard_bytes", [vector_duplicates.SHARD_BYTES, 1])
def test_vector_links_equal_brute_force(spark, monkeypatch, shard_bytes):
    # With tiny shards the large group is compared in several blocks.
    monkeypatch.setattr(vector_duplicates, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 40)
    rows = near_groups()
    got = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), recall=1.0)
    expected = linked_by_hand(rows)
    assert sum(n[1] * c for n, c in expected.items()) > 10_000
    assert Counter(map(tuple, got.collect())) == expected


def test_vector_links_of_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (1, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0, 0.0], 1), (8, [1.0, None, 0.0], 1),
        (9, [1.0, inf, 0.0], 1), (10, [1.0, nan, 0.0], 1), (None, [1.0, 0.01, 0.0], 1), (11, [1.0, 0.0], 1),
        (None, [0.0, 1.0, 0.0], 3),
    ]
    rows = [(*r, None, None, None) for r in rows]
    got = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    found = Counter((r.vec_id, r.n_links, r.component_id) for r in got)
    assert found == Counter({(i, n, c): k for (i, n, c, _), k in linked_by_hand(rows).items()})
    assert {r.kept for r in got if r.vec_id is None and r.n_links == 0} == {True}
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = [
    "A plain line, then another one.",
    "A plain line, then another one.",
    "",
    None,
    "Größe, naïveté \U0001f642 日本語\n\n\n  tab\tend ",
    "<s> not a mark </s> <|endoftext|> <unk>",
    "a▁b",
    " " * 300_000 + "x",
    "long words and short ones " * 4_000,
]


def aligned_by_hand(texts):
    both = aligner(*tokenizer_files())
    found, pairs = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        a = both.a.slow.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = both.b.model.encode(text) if text else []
        sides = [[v.vocabulary.tokens[i] for i in ids] for v, ids in ((both.a, a), (both.b, b))]
        if any(b"".join(side) != whole for side in sides):
            found.append(([], [], []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in sides]
        place = {end: i for i, end in enumerate(ends[0])}
        cuts = [(place[end], j) for j, end in enumerate(ends[1]) if end in place]
        found.append((a, b, cuts))
        pairs.update((a[i], b[j]) for i, j in cuts)
    highest = Counter()
    for (_, second), n in pairs.items():
        highest[second] = max(highest[second], n)
    rows = []
    for doc_id, (a, b, cuts) in enumerate(found):
        groups, i, j = [], 0, 0
        for m, n in cuts:
            groups.append(f"{','.join(map(str, a[i : m + 1]))}|{','.join(map(str, b[j : n + 1]))}")
            i, j = m + 1, n + 1
        times = [(pairs[a[m], b[n]], highest[b[n]]) for m, n in cuts]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        best = sum(n == high for n, high in times)
        rows.append((doc_id, len(a), len(b), len(cuts), len(cuts), best, sum(n for n, _ in times), digest))
    return rows


def test_alignment_equals_a_plain_merge(spark):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, n_a string")
    got = token_alignment(docs, *tokenizer_files())
    expected = aligned_by_hand(TEXTS)
    assert sorted(map(tuple, got.collect())) == expected
    assert expected[2][1:] == expected[3][1:] == expected[6][1:] == (0, 0, 0, 0, 0, 0, "")
    assert token_alignment(docs.where("false"), *tokenizer_files()).count() == 0


def test_common_ends_over_many_stretches():
    rng = np.random.default_rng(5)
    total = 9 * STRETCH + 17
    a, b = (np.append(np.flatnonzero(rng.random(total - 1) < share) + 1, total) for share in (0.4, 0.2))
    at_a, at_b = common_ends(a, b, total)
    assert (a[at_a] == np.intersect1d(a, b)).all() and (b[at_b] == np.intersect1d(a, b)).all()


def spellings_by_hand(docs, drop_every):
    """All word groups, by comparing all pairs of words."""
    counts = Counter()
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(lower)
            code = zlib.crc32(f"{doc_id}:{word}".encode())
            if doc_id is not None and code % drop_every == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [o for o in words if near(w, o)] for w in words}
    best = {w: min(((-words[o], o) for o in around[w]), default=(0, None)) for w in words}
    form = {w: o if -n >= 2 * words[w] and o else None for w, (n, o) in best.items()}
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(around[w]), words[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("limit", [spelling.EDGE_LIMIT, 0])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "EDGE_LIMIT", limit)  # 0: edges are joined by shuffle
    rng = np.random.default_rng(11)
    stems = ["".join(rng.choice(list("abé"), rng.integers(4, 8))) for _ in range(60)]
    docs = [(i, " ".join(rng.choice(stems, 40)) + " Straße STRAßE straße Été!") for i in range(12)]
    docs += [(i, "colours " * 30 + "colour " * 12 + "color " * 5) for i in (50, 51)]
    docs += [(None, "nobody nobody nobody"), (90, None), (91, ""), (92, f"{'m' * 3000} " * 3 + f"{'m' * 3001}, " * 6), (0, docs[0][1])]
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, word string, n string")
    got = spelling_variants(table, drop_every=7)
    expected = spellings_by_hand(docs, 7)
    assert any(r[2] not in (r[0], r[1]) for r in expected)
    assert set(map(tuple, got.collect())) == expected
    assert spelling_variants(table.where(F.lit(False))).count() == 0

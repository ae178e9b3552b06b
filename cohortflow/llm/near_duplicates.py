"""Find texts that share most of their word shingles, by banded minimum hashes.

Texts with equal shingle sets form one class and take part once.  Each class has one key
per band, made of a fixed number of minimum hashes; classes with an equal key in some band
are compared.  The number of hashes is the largest at which pairs just at the threshold
meet in some band with the target recall.  Compared sets are complete, so every link that
is reported holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from .components import components
from .tables import keep
from .words import batches_by_bytes, mix, shingle_hashes, word_hashes

TREES = 10
DEPTH = 8
BLOCK = 512
"""Texts under one node are compared in blocks of about this size."""

ROW_LIMIT = 2_000_000
"""Lists of row numbers above this length are joined by shuffle instead of broadcast."""


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which pairs of similarity ``threshold`` meet with probability ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def _signatures(texts: pa.Array, words: int, prefix: int) -> dict[str, pa.Array]:
    """Shingle set, its digest, and one trie prefix per tree, for each text.

    Shingles are kept as 32-bit codes; two texts differ in similarity from the true value
    only if unequal shingles of theirs share a code (about one pair in four thousand
    million).
    """
    hashes, offsets = word_hashes(texts)
    shingles, owner = shingle_hashes(hashes, offsets, words)
    packed = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32)))
    codes, owner = packed.astype(np.uint32), (packed >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    filled = np.flatnonzero(np.diff(bounds))
    digests, keys = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), TREES), np.uint64)
    if len(filled):
        at = bounds[filled]
        wide = codes.astype(np.uint64)
        for i in range(2):
            digests[i, filled] = np.add.reduceat(mix(wide + np.uint64((i + 1) << 40)), at)
        factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for tree in range(TREES):
            label = np.full(len(filled), tree + 1, dtype=np.uint64)
            for level in range(prefix):
                least = np.minimum.reduceat(codes * factors[tree * DEPTH + level], at)
                label = mix(label ^ least.astype(np.uint64)) + np.uint64(1)
            keys[filled, tree] = label
    return {
        "digest_a": pa.array(digests[0].view(np.int64)),
        "digest_b": pa.array(digests[1].view(np.int64)),
        "labels": pa.array([k.tobytes() for k in keys], pa.binary()),
        "keys": pa.ListArray.from_arrays(
            pa.array(np.arange(len(texts) + 1, dtype=np.int32) * TREES), pa.array(keys.view(np.int64).ravel())
        ),
        "shingles": pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
    }


def _links(sets: list[np.ndarray], labels: np.ndarray, tree: int, block: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the texts under one node are similar, as a symmetric matrix.

    Pairs that already meet in an earlier tree are left to that tree, and with two
    blocks only pairs across them count.
    """
    n = len(sets)
    open_pairs = np.triu(np.ones((n, n), dtype=bool), 1)
    if block.min() != block.max():
        open_pairs &= block[:, None] != block[None, :]
    for earlier in range(tree):
        open_pairs &= labels[:, None, earlier] != labels[None, :, earlier]
    sizes = np.array([len(s) for s in sets], dtype=float)
    # Sets of very different size cannot be similar enough.
    open_pairs &= np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes) - 1e-9
    if not open_pairs.any():
        return open_pairs
    if n == 2:
        common = np.zeros((2, 2))
        common[0, 1] = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
    else:
        flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes.astype(int))
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        column = np.cumsum(np.append(0, flat[1:] != flat[:-1]))
        shared = np.bincount(column)[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((n, n), dtype=np.float64)
        step = max(256, (1 << 22) // n)
        for begin in range(0, int(column.max(initial=-1)) + 1, step):
            a, b = np.searchsorted(column, [begin, begin + step])
            table = np.zeros((n, step), dtype=np.float32)
            table[owner[a:b], column[a:b] - begin] = 1
            common += table @ table.T
    similar = open_pairs & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-9)
    return similar | similar.T


def _roots(similar: np.ndarray) -> np.ndarray:
    """The first member of each text's component."""
    roots = np.arange(len(similar))
    while True:
        near = np.where(similar, roots[None, :], len(similar)).min(axis=1)
        new = np.minimum(roots, near)
        new = np.minimum(new, new[new])
        if (new == roots).all():
            return roots
        roots = new


def _verified(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """row, links and root for the similar texts of each group; groups come one after another."""

    def compare(rows: list[tuple]) -> dict[str, list]:
        if len(rows) < 2:
            return {"row": [], "links": [], "root": []}
        rows.sort(key=lambda r: r[1])
        ids = np.array([r[1] for r in rows], dtype=np.int64)
        labels = np.array([np.frombuffer(r[4], np.uint64) for r in rows])
        similar = _links(
            [np.frombuffer(r[5], np.uint32) for r in rows], labels, rows[0][2], np.array([r[3] for r in rows]), threshold
        )
        links = similar.sum(axis=1)
        found = np.flatnonzero(links)
        return {"row": ids[found], "links": links[found], "root": ids[_roots(similar)[found]] if len(found) else []}

    schema = pa.schema([("row", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])
    waiting: list[tuple] = []
    for batch in batches:
        out = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("group", "row", "tree", "block", "labels", "shingles"))):
            if waiting and waiting[0][0] != row[0]:
                out.append(compare(waiting))
                waiting = []
            waiting.append(row)
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.asarray(o[f.name], np.int64) for o in out])) for f in schema], schema=schema
            )
    if waiting:
        last = compare(waiting)
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(last[f.name], np.int64)) for f in schema], schema=schema)


def near_duplicate_rows(documents: DataFrame, words: int, threshold: float, recall: float) -> DataFrame:
    """One row per document: row, doc_id, text_key, first (its class's first row), copies, links and root."""
    prefix = prefix_length(threshold, recall)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_by_bytes(whole, "text"):
                columns = {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key")}
                yield pa.RecordBatch.from_pydict(columns | _signatures(batch.column("text"), words, prefix))

    signed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign,
        f"doc_id {kind}, text_key long, digest_a long, digest_b long, labels binary, keys array<long>, shingles binary",
    )
    # Row numbers are those of the written table, whatever happens to executors later.
    signed = keep(signed.withColumn("row", F.monotonically_increasing_id()), "text-signatures")

    digest = ["digest_a", "digest_b"]
    classes = signed.groupBy(*digest).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = keep(
        signed.select("row", "doc_id", "text_key", *digest)
        .join(broadcast_if_small(classes.where("copies > 1"), ROW_LIMIT), digest, "left")
        .select("row", "doc_id", "text_key", F.coalesce("first", "row").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies")),
        "text-classes",
    )
    repeats = members.where("row != first").select("row")
    nodes = (
        signed.where(F.octet_length("shingles") > 0)
        .select("row", "keys")
        .join(broadcast_if_small(repeats, ROW_LIMIT), "row", "left_anti")
        .select("row", F.posexplode("keys").alias("tree", "key"))
    )
    shared = (
        nodes.groupBy("tree", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("row") % (1 << 31)).alias("s"), F.bit_xor(F.xxhash64("row")).alias("x"))
        .where("n > 1")
        # Nodes with the same texts under them need one comparison, in the earliest tree.
        .groupBy("n", "s", "x")
        .agg(F.min(F.struct("tree", "key")).alias("node"))
        .select("node.tree", "node.key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    placed = keep(
        nodes.join(shared, ["tree", "key"])
        .withColumn("block", block)
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "row",
            "tree",
            "block",
            F.xxhash64("tree", "key", F.least("block", "against"), F.greatest("block", "against")).alias("group"),
        ),
        "forest-nodes",
    )
    needed = placed.select("row").distinct()
    sets = signed.select("row", "labels", "shingles").join(broadcast_if_small(needed, ROW_LIMIT), "row", "left_semi")
    compared = (
        placed.join(sets, "row")
        .repartition("group")
        .sortWithinPartitions("group")
        .select("group", "row", "tree", "block", "labels", "shingles")
        .mapInArrow(lambda batches: _verified(batches, threshold), "row long, links long, root long")
    )
    compared = keep(compared, "similar-texts")
    links = compared.groupBy("row").agg(F.sum("links").alias("links"))
    roots = components(compared.select(F.col("row").alias("node"), F.col("root").alias("other")))
    linked = links.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumnRenamed("row", "first")
    return members.join(broadcast_if_small(linked, ROW_LIMIT), "first", "left").select(
        "row",
        "doc_id",
        "text_key",
        "first",
        "copies",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("root", "first").alias("root"),
    )


def near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The class, group and links of every document.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word runs
    (case folded) is at least ``threshold``.  Texts with equal sets form a class; classes
    joined by links, directly or through others, form a group.  Returns one row per
    document: doc_id, class_id and group_id (the doc_id of the class's and the group's
    first document), n_copies (documents in the class) and n_links (other classes that
    are linked to it).  Texts shorter than ``words`` count as one run; texts without
    words, NULL included, are copies of each other.
    """
    rows = keep(near_duplicate_rows(documents, words, threshold, recall), "near-duplicates")
    heads = rows.where("row = first and (copies > 1 or links > 0)").select(
        F.col("row").alias("head"), F.col("doc_id").alias("head_id")
    )
    heads = broadcast_if_small(heads, ROW_LIMIT)
    class_heads = heads.select(F.col("head").alias("first"), F.col("head_id").alias("of_class"), F.lit(True).alias("in_class"))
    group_heads = heads.select(F.col("head").alias("root"), F.col("head_id").alias("of_group"), F.lit(True).alias("in_group"))
    return (
        rows.join(class_heads, "first", "left")
        .join(group_heads, "root", "left")
        .select(
            "doc_id",
            F.when(F.col("in_class"), F.col("of_class")).otherwise(F.col("doc_id")).alias("class_id"),
            F.when(F.col("in_group"), F.col("of_group")).otherwise(F.col("doc_id")).alias("group_id"),
            F.col("copies").alias("n_copies"),
            F.col("links").alias("n_links"),
        )
    )


def without_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """``documents`` with one document of each group, in all its columns."""
    rows = keep(near_duplicate_rows(documents, words, threshold, recall), "near-duplicates")
    same = ["doc_id", "text_key"]
    keys = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.max(F.col("row") == F.col("root")).alias("stays"))
    gone = keys.where("not stays").select(F.struct(*same).alias("key"))
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    # Structs compare NULL ids as equal.
    left = documents.withColumn("__key", key).join(
        broadcast_if_small(gone.withColumnRenamed("key", "__gone"), ROW_LIMIT), F.col("__key") == F.col("__gone"), "left_anti"
    )
    twice = keep(keys.where("stays and n > 1").select(F.struct(*same).alias("__twice")), "repeated-documents")
    if twice.isEmpty():
        return left.drop("__key")
    again = F.col("__key") == F.col("__twice")
    twice = broadcast_if_small(twice, ROW_LIMIT)
    once = left.join(twice, again, "left_semi").dropDuplicates(["__key"])
    return left.join(twice, again, "left_anti").unionByName(once).drop("__key")

"""Exact nearest neighbours among binary codes, by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with its own index.  If two codes differ in
fewer than ``segments * (r + 1)`` bits, they differ in at most ``r`` bits of some segment.
A search therefore looks up segments at growing radius and ends once the k-th distance
found lies within what the radius proves to be complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep

SEGMENT = 16
_VALUES = np.arange(1 << SEGMENT, dtype=np.uint16)
_FLIPS = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT + 1)]


def sign_codes(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """id and code (one bit per component: is it positive?, filled up to 64-bit words).

    Rows without a vector are left out; components that are NULL or NaN count as not
    positive.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = np.nan_to_num(lists.flatten().fill_null(0).to_numpy(zero_copy_only=False))
            sizes = np.asarray(lists.value_lengths())
            row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bits = np.zeros((len(sizes), 64 * max(1, -(-int(sizes.max(initial=1)) // 64))), dtype=bool)
            bits[row, place] = values > 0
            codes = np.packbits(bits, axis=1)
            words = np.maximum(1, -(-sizes // 64)) * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([c[:n].tobytes() for c, n in zip(codes, words)], pa.binary())], ["id", "code"]
            )

    kind = vectors.schema[vector_id].dataType.simpleString()
    rows = vectors.select(F.col(vector_id).alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    return rows.mapInArrow(encode, f"id {kind}, code binary")


class CodeIndex:
    """Segment indexes over distinct codes; equal codes share one entry."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        new = np.append(True, (codes[1:] != codes[:-1]).any(axis=1))
        self.first = np.flatnonzero(new)
        self.size = np.minimum(np.diff(self.first, append=len(ids)), k)  # no search needs more of one code
        self.ids, self.codes, self.k = ids, np.ascontiguousarray(codes[new]), k
        parts = self.codes.view(np.uint16)
        self.segments = parts.shape[1]
        self.sorted = [np.argsort(parts[:, s], kind="stable") for s in range(self.segments)]
        self.bounds = [np.searchsorted(parts[o, s], np.arange((1 << SEGMENT) + 1)) for s, o in enumerate(self.sorted)]
        self.seen = np.zeros(len(self.codes), dtype=bool)

    def search(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties by id."""
        parts = code.view(np.uint16)
        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            for s in range(self.segments):
                values = (parts[s] ^ _FLIPS[radius]).astype(np.int64)
                low, high = self.bounds[s][values], self.bounds[s][values + 1]
                low, count = low[high > low], (high - low)[high > low]
                places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                near = self.sorted[s][places]
                near = near[~self.seen[near]]
                self.seen[near] = True
                found = np.append(found, near)
                distances = np.append(distances, np.bitwise_count(self.codes[near] ^ code).sum(axis=1, dtype=np.int64))
            complete = distances < self.segments * (radius + 1)
            if self.size[found[complete]].sum() >= self.k:
                break
        self.seen[found] = False
        if len(found) > self.k:
            best = distances <= np.partition(distances, self.k - 1)[self.k - 1]
            found, distances = found[best], distances[best]
        size = self.size[found]
        rows = np.repeat(self.first[found] - np.cumsum(size) + size, size) + np.arange(size.sum())
        ids, distances = self.ids[rows], np.repeat(distances, size)
        order = np.lexsort((ids, distances))[: self.k]
        return ids[order], distances[order]


def nearest(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every row where ``is_query`` holds, among all rows.

    ``codes`` has id (integer) and code (binary).  Codes and queries are dealt into
    blocks; each pair of blocks is searched by one task.  Only codes of equal length are
    compared.  Returns query_id, neighbour_id, distance and rank, the query itself
    included; ties go to the smaller id.  Fewer rows come back where fewer codes exist.
    """
    codes = keep(codes.where("id is not null and code is not null"), "codes")
    queries = codes.where(is_query)
    n, q = codes.count(), queries.count()
    code_blocks = max(1, n // min(max(n // 64, 20_000), 4_000_000))
    query_blocks = max(1, q // min(max(q // 8, 1_000), 200_000))
    deal = lambda blocks: F.pmod(F.xxhash64("id", F.lit(3)), F.lit(blocks).cast("long"))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    index = codes.select("id", "code", deal(code_blocks).alias("a"), every(query_blocks).alias("b"))
    asked = queries.select(
        F.col("id").alias("query_id"),
        F.col("code").alias("query"),
        every(code_blocks).alias("c"),
        deal(query_blocks).alias("d"),
    )

    def search(key: tuple, own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [], [], []
        sizes = np.array([len(c.as_buffer()) for c in own["code"]], dtype=np.int64)
        asked_codes = [np.frombuffer(c.as_buffer(), np.uint64) for c in asked["query"]]
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            part = own.take(pa.array(rows))
            words = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint64).reshape(len(rows), -1)
            index = CodeIndex(part["id"].to_numpy().astype(np.int64), words, k)
            for query_id, code in zip(asked["query_id"].to_pylist(), asked_codes):
                if code.nbytes == size:
                    ids, distances = index.search(code)
                    out[0].append(np.full(len(ids), query_id))
                    out[1].append(ids)
                    out[2].append(distances)
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.int64())
        return pa.table({"query_id": join(out[0]), "neighbour_id": join(out[1]), "distance": join(out[2])})

    found = (
        index.groupBy("a", "b")
        .cogroup(asked.groupBy("c", "d"))
        .applyInArrow(search, "query_id long, neighbour_id long, distance long")
    )
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

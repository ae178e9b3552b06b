"""Pack tokenised documents into full windows of a target mixture.

Every source has a queue of documents.  Each window credits every source with its share
of tokens, and sources send in turn what their credit allows: a document that is longer is
cut, and goes on in the next windows.  Credit too small for a piece is carried on.  The
corpus is packed in many parts at once: each part also makes good, spread over its windows,
what the parts before it leave owing, which follows from their token counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep
from .tokens import encoder
from .words import batches_by_bytes

PART_TOKENS = 4_000_000
"""Tokens packed by one task at a time; only a part's last window can need padding."""


LEAST_PIECE = 1 / 64
"""Part of a window that a source saves credit for, unless its document ends sooner."""


def tokenised(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id, source, ids (32-bit, little-endian, closed by ``end_id``) and tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_by_bytes(whole, "text"):
                rows = [np.append(r, np.uint32(end_id)) for r in encoder(tokenizer_path).encode(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("source"),
                        pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary()),
                        pa.array([len(r) for r in rows], pa.int64()),
                    ],
                    ["doc_id", "source", "ids", "tokens"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
        encode, f"doc_id {key}, source string, ids binary, tokens long"
    )


def deal(
    lengths: np.ndarray, sources: np.ndarray, share: np.ndarray, owing: np.ndarray, window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window number, offset) that fill windows in turn.

    ``sources`` numbers each document's queue; ``share`` holds each queue's part of a
    window, ``owing`` the tokens that it should send beyond that over all windows.
    """
    queues = [np.flatnonzero(sources == s)[::-1].tolist() for s in range(len(share))]
    waiting = np.array([len(q) > 0 for q in queues])
    left, turn, number, least = int(lengths.sum()), 0, 0, max(1.0, LEAST_PIECE * window)
    grant = share * window + owing * (window / max(left, window))
    credit = np.zeros(len(share))
    done = np.zeros(len(lengths), dtype=np.int64)
    while left:
        credit += grant
        space = min(window, left)
        offset = 0
        while offset < space:
            ready = waiting & (credit >= least)
            if ready.any():
                ready = np.flatnonzero(ready)
                turn = int(ready[np.searchsorted(ready, turn) % len(ready)])
                allowed = int(credit[turn])
            else:  # what is left of the window goes to the source that is owed most
                turn = int(np.argmax(np.where(waiting, credit, -np.inf)))
                allowed = space
            while allowed and offset < space and queues[turn]:
                document = queues[turn][-1]
                size = int(min(space - offset, lengths[document] - done[document], allowed))
                yield document, int(done[document]), size, number, offset
                done[document] += size
                credit[turn] -= size
                allowed -= size
                offset += size
                if done[document] == lengths[document]:
                    queues[turn].pop()
            waiting[turn] = bool(queues[turn])
            turn += 1
        left -= space
        number += 1


def packed(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    end_id: int = 2,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Where every token of every document lies in the packed sequences.

    ``documents`` needs doc_id, text and source (NULL counts as the empty name); a NULL or
    empty text is its end token alone.  Target proportions are the corpus's own, so that
    all sources last to the end, or ``weights`` by source name; once a source is used up
    the others fill its place.  One row per piece of a document: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset and source.
    """
    rows = keep(tokenised(documents, tokenizer_path, end_id), "tokenised")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    parts = max(1, round(total / PART_TOKENS))
    # Stored rows keep their content, so a repeated task deals them to the same parts.
    part = F.pmod(F.xxhash64("doc_id", F.crc32("ids")), F.lit(parts)).cast("int")
    rows = rows.withColumn("part", part)

    counts = rows.groupBy("part", "source").agg(F.sum("tokens").alias("tokens"))
    totals = counts.groupBy("source").agg(F.sum("tokens").alias("all"))
    if weights is None:
        totals = totals.withColumn("share", F.col("all") / F.lit(float(max(total, 1))))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        totals = totals.withColumn("share", F.coalesce(F.try_element_at(given, "source"), F.lit(0.0)) / float(sum(weights.values())))
    earlier = (Window.unboundedPreceding, -1)
    before = counts.groupBy("part").agg(F.sum("tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before")
    )
    sent = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("part").rowsBetween(*earlier)), F.lit(0))
    credits = keep(
        counts.withColumn("sent", sent)
        .join(before, "part")
        .join(totals, "source")
        .select("part", "source", "share", (F.col("share") * F.col("before") - F.col("sent")).alias("owing")),
        "packing-credits",
    )

    def fill(key: tuple, own: pa.Table, credit: pa.Table) -> pa.Table:
        own = own.sort_by([("doc_id", "ascending"), ("tokens", "ascending")]).combine_chunks()
        credit = credit.sort_by("source")
        names = {s: i for i, s in enumerate(credit["source"].to_pylist())}
        lengths = own["tokens"].to_numpy()
        sources = np.array([names[s] for s in own["source"].to_pylist()], dtype=np.int64)
        pieces = list(deal(lengths, sources, credit["share"].to_numpy(), credit["owing"].to_numpy(), window))
        at, start, size, number, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
        ids = own["ids"]
        checks = [
            zlib.crc32(memoryview(ids[int(d)].as_buffer())[4 * a : 4 * (a + n)]) for d, a, n in zip(at, start, size)
        ]
        chosen = own.take(pa.array(at))
        return pa.table(
            {
                "doc_id": chosen["doc_id"],
                "start": start,
                "length": size,
                "ids_crc32": pa.array(checks, pa.int64()),
                "doc_tokens": chosen["tokens"],
                "sequence_id": (np.int64(key[0].as_py()) << 32) + number,
                "offset": offset,
                "source": chosen["source"],
            }
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        rows.groupBy("part")
        .cogroup(credits.groupBy("part"))
        .applyInArrow(
            fill,
            f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string",
        )
    )

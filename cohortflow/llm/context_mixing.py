"""Predict symbols bit by bit behind hashed contexts, by online logistic mixing.

Symbols (words, or the bytes of a word) have binary codes: the class of a symbol, then its
number within the class.  For each bit, one predictor per context tells how often it was 0
or 1 there, and one how frequent the symbols below either bit are at all.  A logistic mixer
combines them with weights gated by how much the contexts have seen.  It learns online,
over every word it is taught, and an adaptive map corrects what it says by how such
predictions turned out.

Contexts, counts and weights are dealt over the cluster by the first context, so the model
grows with the corpus: no table has a fixed size, and no task holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import mix

CLASS_BITS, RANK_BITS = 5, 33
CLASSES = 1 << CLASS_BITS
LEVELS = 8
STEPS = 33
_CHUNK = 1 << 15
_BATCH = 1 << 12
_SLICE = 1 << 13
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Symbols:
    """How often the symbols of each class occur, and how many there are.

    With ``rare``, class 0 is one symbol for everything seen once or never, and class 1
    holds what was seen twice: without the occurrence at hand, that would be rare.
    """

    weight: np.ndarray
    size: np.ndarray
    rare: bool = False

    @property
    def widths(self) -> np.ndarray:
        """How many bits number the symbols of each class."""
        return np.array([int(n - 1).bit_length() for n in np.maximum(self.size, 1)], dtype=np.int64)


def place(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The number of a symbol: codes sort like these numbers."""
    return (classes.astype(np.int64) << RANK_BITS) | ranks.astype(np.int64)


def stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.02) / (zeros + 0.02))


def level(total: np.ndarray) -> np.ndarray:
    """Experience of a context: 0 for none, then by powers of four."""
    return np.minimum(np.ceil(np.log2(1 + total) / 2), LEVELS - 1).astype(np.int64)


_LEVEL = level(np.arange(4 ** (LEVELS - 1))).astype(np.uint8)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def blend(weights: np.ndarray, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The weighted sums of all predictors' outputs, by the weights of each gate."""
    return sum(own.take(gate) * x for own, x in zip(weights, inputs))


def cell(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)


class _Counts:
    """How often symbols were seen behind each value of one context, by the first bits of their codes."""

    def __init__(self, context: np.ndarray, symbols: np.ndarray, learned: np.ndarray, widths: np.ndarray):
        dense = np.unique(context, return_inverse=True)[1]
        classes, ranks = symbols >> RANK_BITS, symbols & ((1 << RANK_BITS) - 1)
        codes = (dense << (CLASS_BITS + RANK_BITS)) | place(classes, ranks << (RANK_BITS - widths[classes]))
        order = np.argsort(codes)
        codes = codes[order]
        # How many bits a code shares with the one before it; -1 behind another context.
        shared = CLASS_BITS + RANK_BITS - np.frexp((codes[1:] ^ codes[:-1]).astype(float))[1]
        shared = np.append(-1, np.maximum(shared, -1)).astype(np.int8)
        until = np.append(0, np.cumsum(learned[order]))
        self.seen = np.empty((CLASS_BITS + int(widths.max()) + 1, len(codes)), dtype=until.dtype if until[-1] >> 31 else np.int32)
        for depth, seen in enumerate(self.seen):
            cuts = np.append(np.flatnonzero(shared < depth), len(codes))
            seen[order] = np.repeat(np.diff(until[cuts]), np.diff(cuts))


def _coded(rows: np.ndarray, symbols: np.ndarray, counts: list[_Counts], known: Symbols, new: bool) -> Iterator[tuple]:
    """The bits of ``rows``, one level of their codes after another.

    Yields rows, bits, the predictors' outputs and a 1, the gate, and the row of the
    adaptive map; then rows and log10 probabilities of what no context has seen any more:
    there, all symbols left in the class are equally likely.  With ``new``, each symbol is
    coded as if it had not been counted here, and only bits are yielded.
    """
    total = np.append(0, np.cumsum(known.weight))
    classes, ranks = symbols[rows] >> RANK_BITS, symbols[rows] & ((1 << RANK_BITS) - 1)
    widths = known.widths[classes]
    if new and known.rare:
        widths[classes == 1] = 0
    seen = [c.seen[0][rows] for c in counts]
    for depth in range(CLASS_BITS + int(known.widths.max())):
        if depth < CLASS_BITS:
            half = CLASSES >> (depth + 1)
            begin = np.arange(CLASSES) & -(2 * half)
            left, right = total[begin + half] - total[begin], total[begin + 2 * half] - total[begin + half]
            own = classes & half > 0
            prior = np.log(np.maximum(right, 1e-9) / np.maximum(left, 1e-9))[classes]
            open_ = ((left > 0) & (right > 0))[classes]
            node = (1 << depth) + (classes >> (CLASS_BITS - depth))
        else:
            deep = widths > depth - CLASS_BITS
            unknown = np.flatnonzero(deep & (sum(seen) == (len(counts) if new else 0)))
            if len(unknown):
                if not new:
                    wide = np.int64(1) << (widths[unknown] - (depth - CLASS_BITS))
                    begin = ranks[unknown] & -wide
                    yield rows[unknown], -np.log10(np.minimum(wide, known.size[classes[unknown]] - begin))
                deep[unknown] = False
            deep = np.flatnonzero(deep)
            if len(deep) < len(rows):
                rows, classes, ranks, widths = rows[deep], classes[deep], ranks[deep], widths[deep]
                seen = [x[deep] for x in seen]
            if not len(rows):
                return
            half = np.int64(1) << (widths - 1 - (depth - CLASS_BITS))
            own = ranks & half > 0
            # Symbols above the middle; fewer than below it only at the end of a class.
            right = known.size[classes] - (ranks & -(2 * half)) - half
            prior, short = np.zeros(len(rows)), np.flatnonzero(right < half)
            prior[short] = np.log(np.maximum(right[short], 1e-9) / half[short])
            open_ = right > 0
            node = np.full(len(rows), CLASSES + depth - CLASS_BITS)
        bits = own
        if new and known.rare and depth == CLASS_BITS - 1:
            bits = own & (classes != 1)
        inputs, levels = np.ones((len(counts) + 2, len(rows)), dtype=np.float32), []
        inputs[0] = prior
        for i, c in enumerate(counts):
            same = c.seen[depth + 1][rows]
            other, seen[i] = seen[i] - same, same
            if new:
                same = same - 1
            inputs[i + 1] = stretch(np.where(own, other, same).astype(np.float32), np.where(own, same, other).astype(np.float32))
            levels.append(_LEVEL.take(same + other, mode="clip"))
        gate = (levels[-2] * np.uint8(LEVELS) + levels[-1]).astype(np.int64)
        if open_.all():
            yield rows, bits, inputs, gate, node
        else:
            open_ = np.flatnonzero(open_)
            yield rows[open_], bits[open_], inputs.take(open_, axis=1), gate[open_], node[open_]


def mixed_log10(contexts: list[np.ndarray], symbols: np.ndarray, learned: np.ndarray, known: Symbols) -> np.ndarray:
    """log10 of each symbol's probability behind its contexts, the coarsest first.

    The rows are distinct; ``learned`` says how often each was seen in training.
    """
    counts = [_Counts(c, symbols, learned, known.widths) for c in contexts]
    width = len(contexts) + 2
    weights, squares = np.zeros((width, LEVELS * LEVELS)), np.full((width, LEVELS * LEVELS), 1e-4)
    weights[:-1] = 1.2 / (width - 1)
    hits = np.repeat(squash((np.arange(STEPS) - STEPS // 2) / 2)[None, :], CLASSES + RANK_BITS, axis=0).ravel() * 8
    seen = np.full(hits.shape, 8.0)
    taught = np.flatnonzero(learned)
    # Every chunk, and every batch in it, is spread over all contexts.
    chunks = -(-len(taught) // _CHUNK)
    for chunk in range(chunks):
        parts = zip(*_coded(taught[chunk::chunks], symbols, counts, known, True))
        rows, bits, inputs, gate, node = (np.concatenate(p, axis=-1) for p in parts)
        if not len(rows):  # all symbols are certain
            continue
        batches = -(-len(rows) // _BATCH)
        spread = np.concatenate([np.arange(b, len(rows), batches) for b in range(batches)])
        bits, inputs, gate, node = bits[spread], inputs.take(spread, axis=1), gate[spread], node[spread] * STEPS
        times = learned[rows[spread]].astype(float)
        cuts = np.linspace(0, len(rows), batches + 1).astype(int)
        for b in range(batches):
            own = slice(cuts[b], cuts[b + 1])
            x, g, n = inputs[:, own], gate[own], times[own]
            z = blend(weights, g, x)
            error = (bits[own] - squash(z)) * n
            used = np.bincount(g, n, minlength=weights.shape[1])
            change = np.stack([np.bincount(g, error * own_input, minlength=weights.shape[1]) for own_input in x])
            change /= np.maximum(used, 1)
            squares += change**2
            weights += 0.02 * change / np.sqrt(squares)
            if chunk or b > batches // 3:
                at = node[own] + cell(z)
                hits += np.bincount(at, n * bits[own], minlength=hits.size)
                seen += np.bincount(at, n, minlength=hits.size)
    refined = np.clip(hits / seen, 1e-6, 1 - 1e-6)
    out = np.zeros(len(symbols))
    for begin in range(0, len(symbols), _SLICE):
        for rows, bits, *rest in _coded(np.arange(begin, min(begin + _SLICE, len(symbols))), symbols, counts, known, False):
            if not rest:
                out[rows] += bits
                continue
            inputs, gate, node = rest
            z = blend(weights, gate, inputs)
            p = (squash(z) + refined[node * STEPS + cell(z)]) / 2
            out[rows] += np.log(np.where(bits, p, 1 - p)) / np.log(10)
    return out


EVENT_FIELDS = "part long, bucket long, size long, events binary, uses long, texts binary"
UNIT = 1 << 24
"""Sums of log10 probabilities travel as whole numbers of this fraction."""


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers; bytes of equal weight stand together, which compresses well."""
    table = np.stack([c.astype(np.int64, copy=False) for c in columns])
    return pa.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(blob: pa.BinaryScalar, columns: int, size: int) -> np.ndarray:
    data = pa.decompress(blob.as_buffer(), size * 8 * columns, "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(columns, -1)


def events_of(part: int, steps: list[np.ndarray], symbols: np.ndarray, trains: np.ndarray, texts: np.ndarray, buckets: int) -> dict:
    """The distinct events of a part, one row per bucket, and the texts in which each occurs.

    ``steps`` lead from the coarsest context to the finest; the first one picks the bucket.
    ``texts`` numbers the text of each symbol, or is -1 where no score is wanted.
    """
    first = mix(steps[0]) >> np.uint64(40)
    rest = np.zeros(len(symbols), dtype=np.uint64)
    for step in steps[1:]:
        rest = mix(rest * _ODD + step.astype(np.uint64) + np.uint64(1))
    last = mix(symbols.astype(np.uint64) + _ODD) >> np.uint64(44)
    key = (first << np.uint64(40)) | (rest >> np.uint64(44) << np.uint64(20)) | last
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    wanted = texts[order] >= 0
    until = np.append(0, np.cumsum(wanted))[np.append(new, len(key))]
    texts = texts[order][wanted]
    columns = [c[order[new]] for c in (*steps, symbols)]
    columns += [np.add.reduceat(trains[order], new, dtype=np.int64) if len(key) else new, np.diff(until)]
    bucket = ((key[new] >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(begins[1:], len(new))[: len(begins)]
    return {
        "part": pa.array(np.full(len(ends), part), pa.int64()),
        "bucket": pa.array(bucket[begins], pa.int64()),
        "size": pa.array(ends - begins, pa.int64()),
        "events": pa.array([packed(*(c[a:b] for c in columns)) for a, b in zip(begins, ends)], pa.binary()),
        "uses": pa.array(until[ends] - until[begins], pa.int64()),
        "texts": pa.array([packed(texts[a:b]) for a, b in zip(until[begins], until[ends])], pa.binary()),
    }


def mixed_sums(events: DataFrame, texts: DataFrame, known: Symbols, steps: int, score: str) -> DataFrame:
    """One row per text with ``score``, the log10 probability of all its symbols.

    ``events`` holds the fields of EVENT_FIELDS.  ``texts`` has rows of a part and lists with
    an item for each of its texts; the result has the items of all lists.
    """

    def predict(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, sizes, columns, texts = [], [], [], []
        for batch in batches:
            parts += batch.column("part").to_pylist()
            sizes += batch.column("size").to_pylist()
            columns += [unpacked(blob, steps + 3, n) for n, blob in zip(batch.column("size").to_pylist(), batch.column("events"))]
            texts += [unpacked(blob, 1, n)[0].astype(np.int32) for n, blob in zip(batch.column("uses").to_pylist(), batch.column("texts"))]
        table = np.concatenate(columns, axis=1)
        del columns
        contexts = [mix(table[0])]
        for step in table[1:steps]:
            contexts.append(mix(contexts[-1] * _ODD + step.astype(np.uint64) + np.uint64(1)))
        whole = mix(contexts[-1] * _ODD + table[steps].astype(np.uint64))
        # In the order of their contexts, rows that follow each other look up neighbouring counts.
        order = np.lexsort((whole, contexts[0]))
        new = np.append(True, np.diff(whole[order]) != 0)
        at, same = order[new], np.empty_like(order)
        same[order] = np.cumsum(new) - 1
        del whole, order, new
        learned = np.bincount(same, table[steps + 1]).astype(np.int64)
        symbols, times = table[steps][at], table[-1].copy()
        contexts = [c[at] for c in contexts]
        del table
        found = mixed_log10(contexts, symbols, learned, known)[same].astype(np.float32)
        rows, begin = [], 0
        for part, size, own in zip(parts, sizes, texts):
            values = np.repeat(found[begin : begin + size], times[begin : begin + size])
            begin += size
            if not len(own):
                continue
            held = np.flatnonzero(np.bincount(own))
            sums = np.rint(np.bincount(own, values)[held] * UNIT)
            rows.append({"of_part": part, "held": len(held), "sums": packed(np.diff(held, prepend=0), sums)})
        for a in range(0, len(rows), 256):
            yield pa.RecordBatch.from_pylist(rows[a : a + 256], pa.schema([("of_part", pa.int64()), ("held", pa.int64()), ("sums", pa.binary())]))

    scores = events.groupBy("bucket").applyInArrow(predict, "of_part long, held long, sums binary")
    lists = [f for f in texts.schema.fields if f.name != "part"]

    def add(key: tuple, texts: pa.Table, scores: pa.Table) -> pa.Table:
        columns = {f.name: texts[f.name].combine_chunks().flatten() for f in lists}
        total = np.zeros(len(columns[lists[0].name]), dtype=np.int64)
        for size, blob in zip(scores["held"].to_pylist(), scores["sums"]):
            steps, sums = unpacked(blob, 2, size)
            total[np.cumsum(steps)] += sums
        return pa.table(columns | {score: total / UNIT})

    fields = ", ".join(f"{f.name} {f.dataType.elementType.simpleString()}" for f in lists)
    return texts.groupBy("part").cogroup(scores.groupBy("of_part")).applyInArrow(add, f"{fields}, {score} double")

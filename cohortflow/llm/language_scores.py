"""Score whole texts by language models learned from a corpus.

Words are counted part by part, and the counts of all parts are added up.  Each word is
then predicted from the words before it by online context mixing.  All words seen once or
never are one symbol there; which of them it was is told by their frequency and, if it is
new, by its spelling, which the same kind of model predicts from the letters before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from .context_mixing import CLASSES, EVENT_FIELDS, RANK_BITS, Symbols, events_of, mixed_sums, packed, place, unpacked
from .tables import keep, passing_tables
from .words import batches_by_bytes, located_words, text_bytes

PART_BYTES = 16 << 20
BUCKET_TOKENS = 500_000
"""Words of training text, or letters of its distinct words, whose contexts one task holds."""
SLICE_TOKENS = 1 << 19
"""Words of a part that are coded at a time, but always whole texts."""


def _part(batch: pa.RecordBatch, number: int) -> Iterator[dict]:
    """The distinct words of a part, then slices of its texts as numbers of these words."""
    hashes, starts, bounds = located_words(batch.column("text"))
    data = text_bytes(batch.column("text"))[0].tobytes()
    trains = np.asarray(batch.column("trains").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
    offsets = np.searchsorted(starts, bounds)
    distinct, first, place, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    # Frequent words get small numbers, which compress well; 0 is the end of a text.
    rank = np.empty(len(distinct), dtype=np.uint32)
    order = np.argsort(-count, kind="stable")
    rank[order] = np.arange(1, len(distinct) + 1)
    learned = np.bincount(place, np.repeat(trains, np.diff(offsets)), minlength=len(distinct))[order].astype(np.int64)
    first = first[order]
    # A word ends before the next one, and with its text.
    ends = np.minimum(np.append(starts, len(data))[first + 1], bounds[np.searchsorted(offsets, first, side="right")])
    words = [b""] + [data[a:b].split(None, 1)[0].lower() for a, b in zip(starts[first].tolist(), ends.tolist())]
    terms = np.insert(rank[place], offsets[1:], 0)
    ends = offsets[1:] + np.arange(1, len(trains) + 1)
    yield {
        "part": pa.array(np.full(len(words), number), pa.int64()),
        "word": pa.array(words, pa.binary()),
        "number": pa.array(np.arange(len(words)), pa.int64()),
        "learned": pa.array(np.append(trains.sum(), learned), pa.int64()),
    }
    cuts = [0, *np.flatnonzero(np.diff(ends // SLICE_TOKENS)) + 1, len(ends)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        sizes = np.diff(ends[a:b], prepend=ends[a - 1] if a else 0)
        yield {
            "part": pa.array([number], pa.int64()),
            "slice": pa.array([(number << 8) + i], pa.int64()),
            "terms": pa.array([packed(terms[ends[b - 1] - sizes.sum() : ends[b - 1]])], pa.binary()),
            "doc_id": _listed(batch.column("doc_id").slice(a, b - a)),
            "trains": _listed(pa.array(trains[a:b])),
            "bytes": _listed(pa.array(np.diff(bounds[a : b + 1]), pa.int64())),
            "n_tokens": _listed(pa.array(sizes, pa.int64())),
        }


def _listed(values: pa.Array) -> pa.ListArray:
    """One list of all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _filled(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema``; columns that are not given are NULL."""
    n = len(columns["part"])
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


_EVENT_SCHEMA = [(f, pa.binary() if f in ("events", "texts") else pa.int64()) for f in ("part", "bucket", "size", "events", "uses", "texts")]


def _spelled(vocabulary: DataFrame, letters: int, hold: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """word and spelled, the log10 probability of its letters, for words that training lacks.

    Every distinct training word teaches its spelling once.
    """
    buckets = 1 + letters // BUCKET_TOKENS
    schema = pa.schema([*_EVENT_SCHEMA, ("word", pa.list_(pa.binary()))])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            words, trains = batch.column("word").to_pylist(), batch.column("count").to_numpy() > 0
            data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8).astype(np.int64)
            lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
            begins = np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(len(words)), lengths)
            at = np.arange(len(data)) - begins[owner]

            def back(*distances: int) -> np.ndarray:
                """The letters so far before each letter, as one number; 0 before the word."""
                return sum(np.where(at >= d, data[np.arange(len(data)) - d], 0) << (8 * i) for i, d in enumerate(distances))

            steps = [back(1, 2), back(3), back(4, 5)]
            new = np.flatnonzero(~trains)
            numbers = np.full(len(words), -1)
            numbers[new] = np.arange(len(new))
            yield _filled(events_of(number, steps, place(data >> 3, data & 7), trains[owner], numbers[owner], buckets), schema)
            if len(new):
                yield _filled({"part": pa.array([number], pa.int64()), "word": _listed(pa.array([words[i] for i in new], pa.binary()))}, schema)
            number += 1

    rows = hold(vocabulary.select("word", "count").mapInArrow(spell, f"{EVENT_FIELDS}, word array<binary>"), "spelling-events")
    letters_known = Symbols(np.ones(CLASSES), np.full(CLASSES, 8))
    return mixed_sums(rows.where("events is not null").drop("word"), rows.where("word is not null").select("part", "word"), letters_known, 3, "spelled")


def language_scores(documents: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of every whole text under two models.

    ``documents`` needs doc_id and text; the models learn from all rows where ``trains``
    holds.  Tokens are words with A-Z in lower case, and one end token per text; NULL and
    empty texts have the end token alone.  The base model takes words by their smoothed
    frequency, the other mixes bit predictors behind the last word and the last two.
    One row per document: doc_id, trains, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score, score and bits_per_byte (NULL for empty texts).
    """
    with passing_tables(documents.sparkSession) as hold:
        return _language_scores(documents, trains, hold)


def _language_scores(documents: DataFrame, trains: Column, hold: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    kind = documents.schema["doc_id"].dataType.simpleString()
    lists = f"doc_id array<{kind}>, trains array<boolean>, bytes array<long>, n_tokens array<long>"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        schema = None
        for whole in batches:
            for batch in batches_by_bytes(whole, "text", PART_BYTES):
                schema = schema or pa.schema(
                    [("part", pa.int64()), ("word", pa.binary()), ("number", pa.int64()), ("learned", pa.int64()), ("slice", pa.int64()), ("terms", pa.binary()),
                     ("doc_id", pa.list_(batch.schema.field("doc_id").type)), ("trains", pa.list_(pa.bool_())), ("bytes", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64()))]
                )
                for columns in _part(batch, number):
                    yield _filled(columns, schema)
                number += 1

    fields = f"part long, word binary, number long, learned long, slice long, terms binary, {lists}"
    rows = hold(documents.select("doc_id", "text", trains.alias("trains")).mapInArrow(split, fields), "corpus-parts")
    words = rows.where("word is not null").select("part", "word", "number", "learned")
    texts = rows.where("terms is not null").drop("word", "number", "learned")
    vocabulary = hold(words.groupBy("word").agg(F.sum("learned").alias("count")), "vocabulary")

    # Class 0 is what was seen once or never, 1 what was seen twice, then by powers of two.
    count = F.col("count")
    of_class = F.when(count < 2, 0).when(count == 2, 1).otherwise(F.least(F.floor(F.log2(count)) + 1, F.lit(CLASSES - 1))).cast("long")
    classes = vocabulary.groupBy(of_class.alias("class")).agg(
        F.sum("count").alias("tokens"), F.count_if(count > 0).alias("distinct"), F.sum(F.length("word") + 1).alias("letters")
    )
    weight, size, letters = np.zeros(CLASSES), np.ones(CLASSES, dtype=np.int64), 0
    tokens = distinct = 0
    for r in classes.collect():  # at most 32 rows
        weight[r["class"]], letters = r["tokens"], letters + r["letters"]
        tokens, distinct = tokens + r["tokens"], distinct + r["distinct"]
        if r["class"]:
            size[r["class"]] = r["distinct"]
    once, twice = weight[0], weight[1]
    weight[0] = once + twice + 1  # what is rare for a text that was not counted
    known = Symbols(weight, size, rare=True)
    # The odds of a rare word to be new, as training words would have been without their own occurrence.
    new = (once + 1) / (once + twice + 2)
    seen_once = np.log10((1 - new) / max(once, 1))
    coded = number_rows(vocabulary.where("count > 1").withColumn("class", of_class), ["word"], "rank", group="class").select(
        "word", "count", (F.shiftleft("class", RANK_BITS) + F.col("rank") - 1).alias("symbol"), F.lit(0.0).alias("rare")
    )
    single = vocabulary.where("count = 1").select("word", "count", F.lit(0).cast("long").alias("symbol"), F.lit(float(seen_once)).alias("rare"))
    with passing_tables(documents.sparkSession) as hold_events:
        spelled = hold(_spelled(vocabulary, letters, hold_events), "spelled-words")
    unseen = spelled.select(
        "word", F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("symbol"), (F.col("spelled") + float(np.log10(new))).alias("rare")
    )
    looked_up = words.select("part", "word", "number").join(coded.unionByName(single).unionByName(unseen), "word").select(
        F.col("part").alias("of_part"), "number", "count", "symbol", "rare"
    )

    floor = np.log10(tokens + 0.5 * (distinct + 1))
    buckets = 1 + tokens // BUCKET_TOKENS
    # Contexts of a very frequent word are dealt to so many buckets, by the word before it.
    shares = 1 + (weight / size / (BUCKET_TOKENS // 4)).astype(np.int64)

    def code(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        number = words["number"].to_numpy()
        count, rare, symbol = np.zeros(len(number)), np.zeros(len(number)), np.zeros(len(number), dtype=np.int64)
        count[number], rare[number], symbol[number] = (words[c].to_numpy() for c in ("count", "rare", "symbol"))
        base = np.log10(count + 0.5) - floor
        symbols, known, base_score, rare_score = [], [], [], []
        for terms, sizes in zip(texts["terms"], texts["n_tokens"]):
            sizes = sizes.values.to_numpy()
            flat, first = unpacked(terms, 1, sizes.sum())[0], np.cumsum(sizes) - sizes
            symbols.append(packed(symbol[flat]))
            known.append(np.add.reduceat((count > 0).astype(np.int64)[flat], first))
            base_score.append(np.add.reduceat(base[flat], first))
            rare_score.append(np.add.reduceat(rare[flat], first))
        columns = {"part": texts["slice"], "symbols": pa.array(symbols, pa.binary())} | {c: texts[c] for c in ("doc_id", "trains", "bytes", "n_tokens")}
        sums = {"n_known": pa.array(known, pa.list_(pa.int64()))} | {
            c: pa.array(v, pa.list_(pa.float64())) for c, v in (("base_score", base_score), ("rare", rare_score))
        }
        return pa.table(columns | sums)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(_EVENT_SCHEMA)
        for batch in batches:
            for part, blob, sizes, learns in zip(*(batch.column(c) for c in ("part", "symbols", "n_tokens", "trains"))):
                sizes = sizes.values.to_numpy()
                symbols, first = unpacked(blob, 1, sizes.sum())[0], np.cumsum(sizes) - sizes
                last, before = np.roll(symbols, 1), np.roll(symbols, 2)
                # Nothing before a text counts; -1 stands for its beginning.
                last[first] = before[first] = -1
                before[first[sizes > 1] + 1] = -1
                dealt = shares[np.maximum(last, 0) >> RANK_BITS]
                outer = last + 1 + ((before * 0x9E3779B1 >> 7) % dealt << (RANK_BITS + 6))
                learns = np.repeat(learns.values.to_numpy(zero_copy_only=False), sizes)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                yield _filled(events_of(part.as_py(), [outer, before + 1], symbols, learns, owner, buckets), schema)

    fields = f"part long, symbols binary, {lists}, n_known array<long>, base_score array<double>, rare array<double>"
    coded = keep(texts.groupBy("part").cogroup(looked_up.groupBy("of_part")).applyInArrow(code, fields), "coded-texts")
    events = coded.select("part", "symbols", "n_tokens", "trains").mapInArrow(deal, EVENT_FIELDS)
    score = F.col("mixed") + F.col("rare")
    return mixed_sums(events, coded.drop("symbols"), known, 2, "mixed").select(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        "base_score",
        score.alias("score"),
        F.when(F.col("bytes") > 0, -score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )

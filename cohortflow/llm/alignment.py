"""Align the tokens of two tokenizers over the same texts, byte by byte.

Where a token of each ends at the same byte, the two are linked and the text is cut.
All texts of a batch are merged in lockstep: one pair of pointers per stretch of text
moves over the token ends of both sides, and finished stretches leave the batch.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep
from .words import batches_by_bytes, text_bytes

STRETCH = 512
"""Bytes that one pair of pointers covers, so that a long text does not hold up the rest."""

BATCH_BYTES = 2 << 20

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level tokenizers of this family split a text into words."""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the letters
    from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token id, in one array."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.length = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.data[np.repeat(self.begin[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairs:
    """Byte-level BPE from a tokenizer file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        letters = _byte_letters()
        entries = json.loads(self.slow.to_str())["model"]["vocab"]
        special = {t.content for t in self.slow.get_added_tokens_decoder().values()}
        tokens = [b""] * self.slow.get_vocab_size(with_added_tokens=True)
        for entry, number in entries.items():
            tokens[number] = entry.encode() if entry in special else bytes(letters[c] for c in entry)
        self.vocabulary = Vocabulary(tokens)
        # Ids in the order of their merges serve as ranks for the faster encoder.
        ranks = {tokens[n]: n for entry, n in entries.items() if entry not in special}
        self.fast = tiktoken.Encoding("byte-pairs", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        probes = [" It's the 1st naïve\n\n  test, über-lange Wörter!? ", " \t x  y\r\n мир 日本 <|endoftext|>", " internationalization"]
        if [self.fast.encode_ordinary(p) for p in probes] != self._slowly(probes):
            self.fast = None

    def _slowly(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.slow.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.fast is None:
            return [np.array(ids, dtype=np.int64) for ids in self._slowly(texts)]
        return [self._fast_ids(t) for t in texts]

    def _fast_ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # a run of white space too long for its pattern
            return np.array(self._slowly([text])[0], dtype=np.int64)


class Pieces:
    """A sentencepiece model; white space is part of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.vocabulary = Vocabulary(
            [
                bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in zip(ids, self.model.id_to_piece(list(ids)))
            ]
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.int64) for ids in self.model.encode(texts, num_threads=1)]


def possible_links(a: Vocabulary, b: Vocabulary) -> np.ndarray:
    """All pairs of ids that can end at the same byte, as sorted codes.

    Of two tokens with a common end, one is a suffix of the other.  So there are no more
    pairs than the tokens have bytes, whatever the corpus.
    """
    width = len(b.tokens)
    codes = set()
    for one, other, code in (
        (a.tokens, b.tokens, lambda i, j: i * width + j),
        (b.tokens, a.tokens, lambda j, i: i * width + j),
    ):
        known: dict[bytes, list[int]] = {}
        for j, token in enumerate(other):
            known.setdefault(token, []).append(j)
        for i, token in enumerate(one):
            for at in range(len(token)):
                codes.update(code(i, j) for j in known.get(token[at:], ()))
    return np.array(sorted(codes), dtype=np.int64)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both sorted lists of byte offsets at which they have the same value.

    Each stretch of bytes has its own pair of pointers, and all pairs advance together.
    """
    edges = np.arange(0, total + STRETCH, STRETCH)
    state = np.stack([np.searchsorted(ends, edges[:-1], side="right") for ends in (a_ends, b_ends)])
    stop = np.stack([np.searchsorted(ends, edges[1:], side="right") for ends in (a_ends, b_ends)])
    found_a, found_b = [], []
    while True:
        open_ = (state < stop).all(axis=0)
        if not open_.all():
            state, stop = state[:, open_], stop[:, open_]
        if not state.shape[1]:
            break
        a, b = a_ends[state[0]], b_ends[state[1]]
        meet = a == b
        found_a.append(state[0, meet])
        found_b.append(state[1, meet])
        state[0] += a <= b
        state[1] += b <= a
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


class GroupWriter:
    """Writes the ids of each group, as ``a1,a2|b1;a3|b2,b3;``, for many texts at once."""

    def __init__(self, ids: int):
        self.ids = ids
        self.printed = Vocabulary([f"{i}{mark}".encode() for mark in ",|;" for i in range(ids)])

    def write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all groups, and where each id's text ends; cuts are the groups' last tokens."""
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        a_codes, b_codes = a.copy(), b.copy()
        a_codes[a_cuts] += self.ids
        b_codes[b_cuts] += 2 * self.ids
        a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        # In each group the tokens of b follow those of a.
        codes[np.arange(len(a)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)] = a_codes
        codes[np.arange(len(b)) + np.repeat(a_cuts + 1, b_sizes)] = b_codes
        return self.printed.joined(codes), np.cumsum(self.printed.length[codes])


class Aligner:
    """Both tokenizers and the table of possible links, built once per worker."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = BytePairs(a_path), Pieces(b_path)
        self.links = possible_links(self.a.vocabulary, self.b.vocabulary)
        self.writer = GroupWriter(max(len(self.a.vocabulary.tokens), len(self.b.vocabulary.tokens)))

    def align(self, texts: pa.Array) -> dict[str, list]:
        """Counts, digest of the groups and the links' places in the table, for each text."""
        _, bounds = text_bytes(texts)
        out = {"n_a": [0] * len(texts), "n_b": [0] * len(texts), "groups_sha256": [""] * len(texts), "links": [b""] * len(texts)}
        filled = np.flatnonzero(np.diff(bounds)).tolist()
        own = [texts[i].as_py() for i in filled]
        a_ids, b_ids = self.a.encode([f" {t}" for t in own]), self.b.encode(own)
        whole = [f" {t}".encode() for t in own]
        same = [
            k
            for k, (t, a, b) in enumerate(zip(whole, a_ids, b_ids))
            if self.a.vocabulary.joined(a).tobytes() == t and self.b.vocabulary.joined(b).tobytes() == t
        ]
        if not same:
            return out
        a_all, b_all = np.concatenate([a_ids[k] for k in same]), np.concatenate([b_ids[k] for k in same])
        a_ends, b_ends = np.cumsum(self.a.vocabulary.length[a_all]), np.cumsum(self.b.vocabulary.length[b_all])
        a_cuts, b_cuts = common_ends(a_ends, b_ends, int(a_ends[-1]))
        places = np.searchsorted(self.links, a_all[a_cuts] * len(self.b.vocabulary.tokens) + b_all[b_cuts]).astype(np.int32)
        written, ends = self.writer.write(a_all, b_all, a_cuts, b_cuts)
        n_a, n_b = (np.array([len(ids[k]) for k in same]) for ids in (a_ids, b_ids))
        # Both sides end with the text, so its last tokens close its last group.
        text_ends = ends[np.cumsum(n_a + n_b) - 1].tolist()
        cut_ends = np.searchsorted(a_cuts, np.cumsum(n_a)).tolist()
        for k, a, b, begin, end, cut, last in zip(
            same, n_a.tolist(), n_b.tolist(), [0, *text_ends], text_ends, [0, *cut_ends], cut_ends
        ):
            i = filled[k]
            out["n_a"][i], out["n_b"][i] = a, b
            out["groups_sha256"][i] = hashlib.sha256(written[begin : end - 1]).hexdigest()
            out["links"][i] = places[cut:last].tobytes()
        return out


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(a_path: str, b_path: str) -> Aligner:
    """This worker's aligner for the two tokenizer files."""
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def token_alignment(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``a_path`` is a byte-level BPE file, ``b_path`` a sentencepiece model.  Returns one
    row per document: doc_id, n_a and n_b (tokens), n_groups (stretches between common
    token ends), n_links (pairs of tokens that end together), n_best (links whose pair is
    the corpus's most frequent one of its second token, ties included), count_sum (the
    frequencies of all its links' pairs) and groups_sha256 (digest of the groups' ids).
    Texts that are NULL or empty, or that a tokenizer changes, have no tokens: zeros and
    an empty digest.  Repeated rows count as often as they occur.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_path, b_path)
        for whole in batches:
            for batch in batches_by_bytes(whole, "text", BATCH_BYTES):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | both.align(batch.column("text")))

    aligned = keep(
        documents.select("doc_id", "text").mapInArrow(
            align, f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, links binary"
        ),
        "aligned-texts",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(text_links(batch.column("links")), minlength=len(total))
            found[: len(total)] += total
            total = found
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "n": total[place]})

    counted = aligned.select("links").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    frequencies = counted.toArrow()  # at most one row per possible link
    both = aligner(a_path, b_path)
    times = np.zeros(len(both.links), np.int64)
    times[frequencies["place"].to_numpy()] = frequencies["n"].to_numpy()
    second = both.links % len(both.b.vocabulary.tokens)
    highest = np.zeros(len(both.b.vocabulary.tokens), np.int64)
    np.maximum.at(highest, second, times)
    shared = documents.sparkSession.sparkContext.broadcast((times, times == highest[second]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, best = shared.value
        for batch in batches:
            places = text_links(batch.column("links"))
            ends = np.cumsum([x.as_buffer().size // 4 for x in batch.column("links")], dtype=np.int64)
            sums = [np.append(0, np.cumsum(v[places], dtype=np.int64)) for v in (best, times)]
            begins = np.append(0, ends[:-1])
            links = ends - begins
            columns = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b")}
            yield pa.RecordBatch.from_pydict(
                columns
                | {"n_groups": links, "n_links": links, "n_best": sums[0][ends] - sums[0][begins]}
                | {"count_sum": sums[1][ends] - sums[1][begins], "groups_sha256": batch.column("groups_sha256")}
            )

    return aligned.mapInArrow(
        rate,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def text_links(column: pa.Array) -> np.ndarray:
    """The places of all links of a batch, text after text."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)

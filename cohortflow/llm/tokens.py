"""Token ids of many texts, encoding each distinct word once.

For tokenizers that drop white space, a text's ids are those of its words in order.
Each worker then keeps the ids of the words it has met, and only new words go through
the tokenizer.  Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from .words import located_words, text_bytes

CACHED_WORDS = 1_500_000
"""Distinct words whose ids a worker keeps at a time (about 20 bytes each)."""

_PLAIN = re.compile(r"([a-z]+)([.,]*)")


class WordEncoder:
    """Encodes texts by the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        joined, parts = self._encode(["ab cd.\n12 É"])[0], self._encode(["ab", "cd.", "12", "É"])
        self.by_word = joined == [i for p in parts for i in p]
        # Does a lower-case word go into the model unchanged, apart from its punctuation?
        probes = ["Hello", "the,", "tionand.,", "x."]
        self.direct = [self._model_ids(w) for w in probes] == self._encode(probes)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_ids(self, word: str) -> list[int] | None:
        """The model's ids of a word of ASCII letters and closing points or commas."""
        match = _PLAIN.fullmatch(word.lower()) if word.isascii() else None
        if not match:
            return None
        return [t.id for part in match.groups() if part for t in self.tokenizer.model.tokenize(part)]

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        ids = [self._model_ids(w) for w in words] if self.direct else [None] * len(words)
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, found in zip(rest, self._encode([words[i] for i in rest])):
            ids[i] = found
        if len(self.known) + len(words) > CACHED_WORDS:
            self._forget()
        length = np.array([len(x) for x in ids], dtype=np.int64)
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], dtype=np.uint32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for NULL and empty texts."""
        raw, _ = text_bytes(texts)
        whole = not self.by_word
        if not whole and self.special:
            # Special tokens are found in raw text, before case is folded.
            marks = [s.encode() for s in self.special]
            data = raw.tobytes()
            whole = any(m in data for m in marks)
        if whole:
            return [np.array(ids, dtype=np.uint32) for ids in self._encode([t or "" for t in texts.to_pylist()])]
        hashes, starts, bounds = located_words(texts)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(self.known) + len(new) > CACHED_WORDS:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            ends = np.append(starts[1:], len(raw))
            inner = np.searchsorted(bounds, starts, side="right")
            ends = np.minimum(ends, bounds[np.minimum(inner, len(bounds) - 1)])
            data = raw.tobytes()
            words = [data[a:b].decode().strip(" \t\n\x0b\f\r") for a, b in zip(starts[first[new]], ends[first[new]])]
            self._learn(words, distinct[new])
            at = np.searchsorted(self.known, distinct)
        begin, length = self.begin[at][place], self.length[at][place]
        total = np.cumsum(length)
        flat = self.ids[np.repeat(begin - total + length, length) + np.arange(total[-1] if len(total) else 0)]
        cuts = np.concatenate([[0], total])[np.searchsorted(starts, bounds)]
        return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]

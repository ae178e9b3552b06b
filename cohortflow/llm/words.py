"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes outside the ASCII white space characters.
All functions work on whole texts, in slabs of bounded size, so that neither a
batch of many texts nor one very long text needs memory beyond its slab.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 21
"""Bytes hashed at a time; a slab ends between two words."""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII letters and digits, and every byte of a non-ASCII character, are part of
# a plain word; all else separates words.
_NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (all bits depend on all bits)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def _byte_codes(fold_case: bool, gap: np.ndarray) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[gap] = 0
    return codes


_CODES = {
    (fold, plain): _byte_codes(fold, _NOT_ALNUM if plain else _SPACE)
    for fold in (False, True)
    for plain in (False, True)
}
_powers = np.ones(1, dtype=np.uint64)


def _power_table(length: int) -> np.ndarray:
    """Powers of the multiplier, at least ``length`` of them."""
    global _powers
    if len(_powers) < length:
        size = max(1024, 2 * length)
        table = np.full(size, _MULTIPLIER, dtype=np.uint64)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text in it.

    NULL counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return raw, bounds - bounds[0]


def word_hashes(
    texts: pa.Array, fold_case: bool = True, plain: bool = False, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the offsets of each text's words.

    See :func:`located_words` for the options.
    """
    hashes, starts, bounds = located_words(texts, fold_case, plain, stem)
    return hashes, np.searchsorted(starts, bounds)


def located_words(
    texts: pa.Array, fold_case: bool = True, plain: bool = False, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where each starts in the texts' bytes, and the texts' bounds there.

    With ``fold_case`` the letters A-Z hash as a-z.  With ``plain``, words are runs of
    letters and digits, so punctuation around a word does not change its hash.
    With ``stem``, only the first so many bytes of each word count.
    """
    gap, codes = (_NOT_ALNUM if plain else _SPACE), _CODES[fold_case, plain]
    raw, bounds = text_bytes(texts)
    hashes, starts = [], []
    for begin, end in _slabs(raw, bounds):
        part = raw[begin:end]
        space = gap[part]
        first = np.empty(len(part), dtype=bool)
        first[0] = True
        first[1:] = space[:-1]
        inner = bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, end)]
        first[inner - begin] = True
        first &= ~space
        at = np.flatnonzero(first)
        if not len(at):
            continue
        place = np.arange(at[0], len(part)) - np.repeat(at, np.diff(at, append=len(part)))
        # White space has code 0, so the run after a word adds nothing to it.
        longest = int(place.max()) + 1
        values = codes[part[at[0] :]] * _power_table(longest)[place]
        if stem:
            values[place >= stem] = 0
        hashes.append(mix(np.add.reduceat(values, at - at[0])))
        starts.append(at + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), bounds
    return np.concatenate(hashes), np.concatenate(starts), bounds


def _slabs(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about SLAB_BYTES that end at white space or at a text's end."""
    begin, total = 0, len(raw)
    while begin < total:
        end = min(begin + SLAB_BYTES, total)
        if end < total:
            text_end = bounds[np.searchsorted(bounds, end, side="right") - 1]
            gaps = np.flatnonzero(_SPACE[raw[begin:end]])
            inner = max(text_end, begin + gaps[-1] + 1 if len(gaps) else begin)
            while inner <= begin:  # one word fills the slab: go on to its end
                stop = min(end + SLAB_BYTES, total)
                gaps = np.flatnonzero(_SPACE[raw[end:stop]])
                next_text = bounds[np.searchsorted(bounds, end, side="left")]
                inner = min(next_text, end + gaps[0] if len(gaps) else total)
                if not len(gaps) and next_text > stop:
                    end, inner = stop, begin
            end = int(inner)
        yield begin, end
        begin = end


def batches_by_bytes(batch: pa.RecordBatch, column: str, limit: int = 4 * SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``limit`` bytes each."""
    if batch.num_rows == 0:
        return
    _, bounds = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def text_index(offsets: np.ndarray) -> np.ndarray:
    """For items grouped by ``offsets``: the index of each item's text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their texts' indices.

    A text of fewer words has one shingle of all its words; an empty text none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[:-1], n)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_MULTIPLIER) + words[at + k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            live = counts[short] > k
            extra[live] = extra[live] * np.uint64(_MULTIPLIER) + words[offsets[short][live] + k]
        out, owner = np.concatenate([out, extra + np.uint64(1)]), np.concatenate([owner, short])
    return mix(out), owner

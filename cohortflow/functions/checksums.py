"""CRC-32 of a file from the checksums of its parts."""

from __future__ import annotations

import zlib
from collections.abc import Iterable

_POLYNOMIAL = 0xEDB88320
_ONE = 1 << 31
"""Polynomials have their lowest power in the highest bit."""


def _times(a: int, b: int) -> int:
    """The product of two polynomials, modulo the checksum's."""
    product = 0
    for power in range(32):
        if a & (_ONE >> power):
            product ^= b
        b = (b >> 1) ^ (_POLYNOMIAL if b & 1 else 0)
    return product


def _shift(size: int) -> int:
    """What ``size`` further bytes multiply a checksum by."""
    factor, step = _ONE, _ONE >> 8
    while size:
        if size & 1:
            factor = _times(factor, step)
        step, size = _times(step, step), size >> 1
    return factor


def joined_crc32(start: bytes, parts: Iterable[tuple[int, int]]) -> int:
    """The CRC-32 of ``start`` followed by parts of known (CRC-32, size)."""
    total = zlib.crc32(start)
    for checksum, size in parts:
        total = _times(_shift(size), total) ^ checksum
    return total

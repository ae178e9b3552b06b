"""Broadcast a join side only after checking that it is small."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_ROW_LIMIT = 1_000_000
"""Code maps above this many rows are joined by shuffle instead of broadcast."""

PATIENT_ROW_LIMIT = 2_000_000
"""Patient-level tables above this many rows are joined by shuffle."""


def broadcast_if_small(df: DataFrame, max_rows: int, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``bound`` is an optional frame with at least as many rows as ``df`` (for
    example the table a lookup is grouped from); counting it is cheaper than
    running ``df``.  The check reads at most ``max_rows + 1`` rows.  Above the
    limit the frame is returned unchanged and Spark shuffles both sides
    (adaptive execution can still switch to a broadcast from measured sizes).
    """
    source = df if bound is None else bound
    return F.broadcast(df) if fits(source, max_rows) else df


# Outcome of earlier checks of the same (immutable) DataFrame object, so a
# plan that joins one input several times counts it once.
_checked: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def fits(source: DataFrame, max_rows: int) -> bool:
    """Whether ``source`` has at most ``max_rows`` rows."""
    try:
        known = _checked.setdefault(source, {})
    except TypeError:
        known = {}
    if max_rows not in known:
        known[max_rows] = source.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]

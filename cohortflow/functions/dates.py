"""Day arithmetic relative to a patient's index date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def day_offset(when: Column, index_date: Column) -> Column:
    """Calendar days from ``index_date`` to the date of ``when`` (negative before)."""
    return F.datediff(F.to_date(when), index_date)


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, built from its ISO text so that neither
    the Python process's nor the session's time zone can shift it."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_timestamp(as_of: dt.date | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def as_of_date(as_of: dt.date | dt.datetime) -> dt.date:
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def calendar_days_since(index_date: Column, as_of: dt.date | dt.datetime) -> Column:
    """Calendar days from ``index_date`` to the date of ``as_of``."""
    return F.datediff(F.lit(as_of_date(as_of)), index_date)


def rounded_days_since(index_date: Column, as_of: dt.date | dt.datetime) -> Column:
    """Elapsed time from midnight of ``index_date`` to ``as_of`` in whole days,
    rounded to the nearest day with halves rounded up."""
    seconds = F.timestamp_diff(
        "SECOND", index_date.cast("timestamp_ntz"), timestamp_ntz_literal(as_of_timestamp(as_of))
    )
    return F.floor((seconds * 2 + SECONDS_PER_DAY) / (2 * SECONDS_PER_DAY)).cast("int")

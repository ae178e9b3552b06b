"""Text forms of output values for CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def field_text(col: Column, data_type: T.DataType, decimals: str = "fixed") -> Column:
    """One field as text: dates ``YYYY-MM-DD``, integers in decimal, decimals
    with their five places (``'fixed'``) or trimmed (``'trimmed'``)."""
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, T.DecimalType):
        fixed = col.cast("string")
        return fixed if decimals == "fixed" else trimmed_decimal(fixed)
    return col.cast("string")


def trimmed_decimal(fixed: Column) -> Column:
    """``-999.00000`` to ``-999``, ``0.50000`` to ``.5``, ``0.00000`` to ``0``."""
    no_zeros = F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1")
    no_point = F.regexp_replace(no_zeros, r"\.$", "")
    return F.regexp_replace(no_point, r"^(-?)0\.", "$1.")


def quoted_when_needed(text: Column) -> Column:
    """CSV quoting: wrap in quotes (doubling inner quotes) when the value holds
    a comma, a quote or a line break.  An empty string is written as ``""`` so
    that it reads back as empty text rather than as a missing value."""
    needs = text.rlike('[,"\r\n]') | (text == F.lit(""))
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def csv_line(fields: list[Column], quote: bool = False) -> Column:
    """Fields joined by commas; NULL when any field is NULL."""
    parts: list[Column] = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(quoted_when_needed(f) if quote else f)
    return F.concat(*parts)

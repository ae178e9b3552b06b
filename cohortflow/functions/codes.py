"""Matching of coded concepts (``PREFIX:code``) by literal prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_enabled(prefix: str | None) -> bool:
    """An empty or missing prefix switches its code system off."""
    return bool(prefix)


def starts_with(code: Column, prefix: str) -> Column:
    """Literal, case-sensitive prefix test (no wildcards)."""
    return code.startswith(F.lit(prefix))


def after_prefix(code: Column, prefix: str, length: int | None = None) -> Column:
    """The text after ``prefix``; at most ``length`` characters when given."""
    start = len(prefix) + 1
    if length is None:
        return F.substring(code, start, 1 << 30)
    return F.substring(code, start, length)


def java_regex_literal(text: str) -> str:
    """``text`` as a Java regular expression that matches it literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def code_system(code: Column) -> Column:
    """The text before the first ``:`` of a code, NULL when there is none."""
    return F.when(F.instr(code, ":") > 0, F.substring_index(code, ":", 1))

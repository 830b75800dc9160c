"""Text helpers as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tabs(line: Column) -> Column:
    """Split on every tab, keeping empty and trailing empty fields."""
    return F.split(line, "\t", -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` of an array, null beyond its length."""
    return F.get(fields, i)


def all_digits(text: Column, max_len: int | None = None) -> Column:
    """True when ``text`` is one or more ASCII digits (at most ``max_len``)."""
    bound = "+" if max_len is None else "{1,%d}" % max_len
    # \z, not $: in Java regex $ also matches before a trailing line break.
    return text.rlike("^[0-9]" + bound + "\\z")

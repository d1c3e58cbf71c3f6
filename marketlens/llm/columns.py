"""Column expressions shared by the native text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: the space and the ASCII controls tab to carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_PATTERN = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than separators."""
    return F.array_remove(F.split(text, SEPARATOR_PATTERN), "")

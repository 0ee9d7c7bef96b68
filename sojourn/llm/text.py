"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"
WORD_BREAK_PATTERN = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null or blank text."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_BREAKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, WORD_BREAK_PATTERN)))


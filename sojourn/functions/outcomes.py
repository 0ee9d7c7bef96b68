"""Outcome flags, threshold rules and the brood success proportion.

The proportion reproduces IEEE double arithmetic exactly: a maximum over only
missing counts is minus infinity, ``x / 0`` is an infinity or NaN, and the
range flag is judged on that raw ratio before clamping. Spark raises on
division by zero under ANSI mode and orders NaN above every number, so each
case is an explicit branch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F



def _double(value: str) -> Column:
    return F.lit(float(value))


def failure_flag(status: Column, failure_flags: Iterable[tuple[str, str]]) -> Column:
    """Map a failure text to its flag letter; null for any other text."""
    expr = None
    for text, flag in failure_flags:
        expr = (F.when(status == text, flag) if expr is None
                else expr.when(status == text, flag))
    return expr


def one_hot_flags(flag: Column, letters: Iterable[str]) -> list[Column]:
    """One 0/1 integer column per letter; a null flag gives all zeros."""
    return [F.coalesce((flag == x).cast("int"), F.lit(0)).alias(x) for x in letters]


def fate_sum(letters: Iterable[str] = ("s", "p", "a", "w", "f", "u")) -> Column:
    """Row-wise sum of the outcome indicator columns."""
    total = None
    for x in letters:
        total = F.col(x) if total is None else total + F.col(x)
    return total


def over_threshold(species: Column, days: Column,
                   thresholds: Iterable[tuple[str, int]]) -> Column:
    """True when ``days`` is strictly above the species' threshold; false otherwise."""
    cond = F.lit(False)
    for name, limit in thresholds:
        cond = cond | ((species == name) & (days > limit))
    return F.coalesce(cond, F.lit(False))


def ieee_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as IEEE doubles, where a null operand stands for minus infinity."""
    n = F.coalesce(num.cast("double"), _double("-inf"))
    d = F.coalesce(den.cast("double"), _double("-inf"))
    return (
        F.when(F.isnan(n) | F.isnan(d), _double("nan"))
        .when(d == 0, F.when(n > 0, _double("inf")).when(n < 0, _double("-inf"))
              .otherwise(_double("nan")))
        .otherwise(n / d)
    )


def range_flag(ratio: Column) -> Column:
    """``Above 1``, ``Negative`` or ``Good`` for a raw ratio; NaN is ``Good``."""
    return (
        F.when(F.isnan(ratio), "Good")
        .when(ratio > 1, "Above 1")
        .when(ratio < 0, "Negative")
        .otherwise("Good")
    )


def clamp_unit(ratio: Column) -> Column:
    """Clamp a raw ratio into [0, 1]; NaN becomes 0 and negative zero becomes 0."""
    return (
        F.when(F.isnan(ratio), F.lit(0.0))
        .when(ratio >= 1, F.lit(1.0))
        .when(ratio <= 0, F.lit(0.0))
        .otherwise(ratio)
    )

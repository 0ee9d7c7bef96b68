"""Column expressions shared by the operators. All are built-in Spark expressions."""

from sojourn.functions.dates import parse_visit_date, visit_date_parses
from sojourn.functions.outcomes import (
    failure_flag,
    fate_sum,
    one_hot_flags,
    over_threshold,
    ieee_ratio,
    range_flag,
    clamp_unit,
)
from sojourn.functions.text import squash

__all__ = [
    "parse_visit_date",
    "visit_date_parses",
    "failure_flag",
    "fate_sum",
    "one_hot_flags",
    "over_threshold",
    "ieee_ratio",
    "range_flag",
    "clamp_unit",
    "squash",
]

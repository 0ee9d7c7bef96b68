"""Visit order as one number, so first/last-row aggregates stay hash aggregations.

Spark runs ``min``/``max``/``min_by``/``max_by`` in a hash aggregation only when
the aggregation buffers are fixed-width; an order given as a struct of
(date, record) forces a sort-based aggregation, which sorts every input row
first. Packing the order into a single DECIMAL(38, 0) keeps it exact and
hashable: days since 1970 fill the top digits, the record id (shifted to be
non-negative) the next twenty, and an optional tie-break digit the last one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
_SEQ_SHIFT = 10 ** 19          # above |bigint|, so every shifted record id is non-negative
_SEQ_SPAN = 10 ** 20           # shifted record ids are below this


def _dec(value: int | Column) -> Column:
    if isinstance(value, int):
        return F.lit(Decimal(value)).cast(_DEC)
    return value.cast(_DEC)


def visit_order_key(date: Column, seq: Column, tiebreak: Column | None = None) -> Column:
    """Exact numeric key ordered like (date, seq[, tiebreak]); ``tiebreak`` must be 0-9."""
    days = F.unix_date(date)
    key = _dec(days) * _dec(_SEQ_SPAN) + (_dec(seq) + _dec(_SEQ_SHIFT))
    if tiebreak is not None:
        key = key * _dec(10) + _dec(tiebreak)
    return key.cast(_DEC)


def last_digit(key: Column) -> Column:
    """The tie-break digit of a key built with one."""
    return F.pmod(key, _dec(10)).cast("int")

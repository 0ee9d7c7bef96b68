"""Joins against site-by-year panels.

A panel has one row per site and year, so its size is bounded by the study
design, not by the visit log. Spark picks the join from the panel's real size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_panel(df: DataFrame, panel: DataFrame, columns: Sequence[str],
                 keys: Sequence[str] = ("site", "year"), fill=0) -> DataFrame:
    """Left-join panel ``columns`` by ``keys``; missing or null values become ``fill``."""
    joined = df.join(panel.select(*keys, *columns), list(keys), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(fill).cast(panel.schema[c].dataType))
                               for c in columns})

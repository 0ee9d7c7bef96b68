"""Small hand-built inputs: a golden visit log and site-year panels for two sites.

All rows are made up for the tests. ``None`` is a missing value and ``""`` a
blank text, which the jobs treat differently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.schemas import CLIMATE_SCHEMA, RAW_VISIT_SCHEMA, TREATMENT_SCHEMA
from sojourn.spec import CLIMATE

ENTERED = dt.datetime(2021, 1, 1, 12, 0, 0)

# visit_seq, nest_id, site, species, visit_date, nest_status, chick_status, young, fledged
GOLDEN_LOG = [
    (1, "I-1", "S1", "PIPL", "2020-05-01", "Active", None, None, None),
    (2, "I-1", "S1", "PIPL", "2020-05-08", "Failed-Weather", None, None, None),
    (3, "I-1", "S1", "PIPL", "2020-05-12", "Hatched", "Live Chicks", 4, None),
    (4, "I-1", "S1", "PIPL", "2020-06-09", "Hatched", "Unknown Outcome", None, 3),
    (5, "O-2", "S1", "PIPL", "2020-05-12", "Hatched", "Live Chicks", 2, None),
    (6, "O-2", "S1", "PIPL", "2020-06-08", "Hatched", "Unknown Outcome", None, None),
    (7, "O-3", "S1", "LETE", "2020-06-01", "Hatched", "Live Chicks", 3, None),
    (8, "O-3", "S1", "LETE", "2020-06-22", "Hatched", "Failed-Predation", None, None),
    (9, "N4", "S2", "LETE", "2021-06-01", "Active", None, None, None),
    (10, "N4", "S2", "LETE", "2021-06-05", "Active", None, None, None),
    (11, "N4", "S2", "LETE", "2021-06-05", "Failed-Flooded", None, None, None),
    (12, "N5", "S2", "LETE", "2021-06-01", "Active", None, None, None),
    (13, "N5", "S2", "LETE", "2021-06-04", "Active", None, None, None),
    (14, "N6", "S2", "LETE", "2026-06-01", "Hatched", "Fledged", 0, 2),
    (15, "N7", "S1", "LETE", "2020-06-01", "Active", "", None, None),
    (16, "N7", "S1", "LETE", "2020-06-15", "Hatched", "Live Chicks", 2, None),
    (17, "N7", "S1", "LETE", "2020-06-25", "Hatched", "", None, 0),
    (18, "N8", "S1", "PIPL", "2009-06-01", "Failed-Predation", None, None, None),
    (19, "N9", "SX", "PIPL", "2020-06-01", "Failed-Predation", None, None, None),
]


def raw_rows(rows) -> list[tuple]:
    """Expand short log rows to the full raw schema."""
    out = []
    for seq, nest, site, species, date, nest_status, chick_status, young, fledged in rows:
        out.append((seq, nest, site, species, date, nest_status, chick_status, None, young,
                    fledged, None, None, "XX", None, ENTERED))
    return out


def visit_frame(spark: SparkSession, rows=GOLDEN_LOG) -> DataFrame:
    return spark.createDataFrame(raw_rows(rows), RAW_VISIT_SCHEMA)


def panel_rows(sites=(1, 2), years=range(2010, 2026)):
    """Panels for sites ``S<n>``: treatment flags and climate values from simple rules of n and year."""
    treatment, climate = [], []
    for n in sites:
        for year in years:
            treatment.append((f"S{n}", year,
                              int(n == 1 and year >= 2020),
                              int(year >= 2011 + n % 4),
                              int(n % 5 == 0 and 2020 <= year <= 2022),
                              int(n % 2 == 1 and year >= 2020)))
            climate.append((f"S{n}", year,
                            *[10.0 * (i + 1) + ((7 * n + 3 * year + i) % 16) / 4.0
                              for i in range(len(CLIMATE))]))
    return treatment, climate


def panel_frames(spark: SparkSession, sites=(1, 2)):
    treatment, climate = panel_rows(sites)
    return (spark.createDataFrame(treatment, TREATMENT_SCHEMA),
            spark.createDataFrame(climate, CLIMATE_SCHEMA))

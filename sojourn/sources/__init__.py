"""Readers and writers: the visit log, the site-year panels and the model-ready tables."""

from sojourn.sources.schemas import (
    RAW_VISIT_SCHEMA,
    TREATMENT_SCHEMA,
    CLIMATE_SCHEMA,
    INTERVAL_SCHEMA,
    BROOD_SCHEMA,
)
from sojourn.sources.visits import import_visit_csv, read_visit_log, typed_visits
from sojourn.sources.panels import panel_from_rows, read_panel, read_treatments, read_climate
from sojourn.sources.store import TableStore, work_root

__all__ = [
    "RAW_VISIT_SCHEMA",
    "TREATMENT_SCHEMA",
    "CLIMATE_SCHEMA",
    "INTERVAL_SCHEMA",
    "BROOD_SCHEMA",
    "read_visit_log",
    "import_visit_csv",
    "typed_visits",
    "read_panel",
    "panel_from_rows",
    "read_treatments",
    "read_climate",
    "TableStore",
    "work_root",
]

"""Loading the study inputs from a data folder and deriving the shared frames."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators.cohort import COHORT_COLUMNS, prepare_cohort
from sojourn.operators.intervals import all_intervals, chick_intervals, nest_intervals, staged_visits
from sojourn.operators.broods import brood_table
from sojourn.sources.store import work_root
from sojourn.sources.panels import read_climate, read_treatments
from sojourn.sources.visits import numbered_visit_csv, read_visit_log, typed_visits
from sojourn.spec import DEFAULT_SPEC, StudySpec

VISITS, TREATMENTS, CLIMATE = "nest_visits", "site_treatments", "site_climate"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class StudyInputs:
    """The raw log and both panels, plus the frames every query starts from."""

    raw: DataFrame
    treatments: DataFrame
    climate: DataFrame
    spec: StudySpec = DEFAULT_SPEC

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str,
             spec: StudySpec = DEFAULT_SPEC) -> "StudyInputs":
        """Inputs from Parquet tables ``<name>.parquet`` in ``data_dir``."""
        return cls(
            raw=read_visit_log(spark, table_path(data_dir, VISITS)),
            treatments=read_treatments(spark, table_path(data_dir, TREATMENTS)),
            climate=read_climate(spark, table_path(data_dir, CLIMATE)),
            spec=spec,
        )

    @classmethod
    def load_csv(cls, spark: SparkSession, data_dir: str,
                 spec: StudySpec = DEFAULT_SPEC) -> "StudyInputs":
        """Inputs from CSV exports ``<name>.csv`` in ``data_dir``, read by header.

        The log is imported into the shared work folder once, so that its records keep their numbers.
        """
        folder = data_dir.rstrip("/")
        imported = f"{work_root(spark)}/import-{uuid.uuid4().hex[:12]}"
        return cls(
            raw=numbered_visit_csv(spark, f"{folder}/{VISITS}.csv", imported),
            treatments=read_treatments(spark, f"{folder}/{TREATMENTS}.csv", "csv"),
            climate=read_climate(spark, f"{folder}/{CLIMATE}.csv", "csv"),
            spec=spec,
        )

    def with_raw(self, raw: DataFrame) -> "StudyInputs":
        return StudyInputs(raw, self.treatments, self.climate, self.spec)

    @property
    def typed(self) -> DataFrame:
        return typed_visits(self.raw)

    @property
    def cohort(self) -> DataFrame:
        return prepare_cohort(self.typed, self.treatments, self.spec)

    @property
    def staged(self) -> DataFrame:
        return staged_visits(self.cohort, self.spec)

    def nest_intervals(self) -> DataFrame:
        return nest_intervals(self.cohort, self.treatments, self.climate, self.spec)

    def chick_intervals(self) -> DataFrame:
        return chick_intervals(self.cohort, self.treatments, self.climate, self.spec)

    def all_intervals(self) -> DataFrame:
        """Both interval tables from one pass over the cohort, with a ``stage`` column."""
        return all_intervals(self.cohort, self.treatments, self.climate, self.spec)

    def broods(self, blank_as_missing: bool = False) -> DataFrame:
        return brood_table(self.cohort, self.treatments, self.spec, blank_as_missing)

    def cohort_rows(self) -> DataFrame:
        return self.cohort.select(*COHORT_COLUMNS)

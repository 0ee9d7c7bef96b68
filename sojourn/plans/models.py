"""The study's advertised models over a data folder, fitted by posterior sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators.models import fit_competing_risks, fit_dynamic_abundance, fit_zero_one_beta
from sojourn.plans.inputs import StudyInputs


def multinomial_survival_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competing-risk survival of nest and chick fates on treatments and climate, per cause.

    The interval tables hold 0 for missing climate, so measurements come from the panel.
    """
    inputs = StudyInputs.load(spark, data_dir)
    climate = inputs.climate.select("site", "year", *inputs.spec.climate)
    intervals = inputs.all_intervals().drop(*inputs.spec.climate).join(climate, ["site", "year"], "left")
    return fit_competing_risks(intervals, inputs.spec.treatments, inputs.spec.climate)


def zoib_brood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-one-inflated beta regression of brood fledging proportion on the treatments."""
    inputs = StudyInputs.load(spark, data_dir)
    return fit_zero_one_beta(inputs.broods(), inputs.spec.treatments)


def dynamic_abundance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nests per site and year with density dependence and treatment effects."""
    inputs = StudyInputs.load(spark, data_dir)
    return fit_dynamic_abundance(inputs.cohort, inputs.treatments, inputs.spec.treatments)

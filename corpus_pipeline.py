"""From raw documents to a training corpus, one stage at a time.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns the columns of ``documents``; the last one adds the
position in the training order. Every stage is written and read again, so a
failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.llm.benchmark_leaks import find_leaks
from sojourn.llm.line_chunks import remove_repeated_passages
from sojourn.llm.near_duplicates import near_duplicates
from sojourn.llm.quality_rules import fit_ranges, judge, measure
from sojourn.llm.queries import table
from sojourn.llm.scratch import saved
from sojourn.llm.source_mix import mix_sources


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    # Each document travels with its measures, so that no join has to bring its text back.
    # This copy of all texts stays on disk, so it is compressed more strongly than Spark does by default.
    measured = saved(measure(docs, carry=True), compression="zstd")
    return judge(measured, fit_ranges(measured)).where("kept").select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds."""
    return remove_repeated_passages(docs).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    kept = saved(near_duplicates(docs).where("kept").select("doc_id"))
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = saved(find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, with mix_position."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", order_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs

"""The text operators applied to a folder of tables.

Every query takes (spark, data_dir) and returns a DataFrame over all rows and
whole texts of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.benchmark_leaks import find_leaks
from sojourn.llm.byte_pairs import BytePairs, encode_and_decode
from sojourn.llm.language_mixture import identify_languages, learn_languages
from sojourn.llm.license_scan import scan_licenses
from sojourn.llm.line_chunks import remove_repeated_passages
from sojourn.llm.masked_lm import encoded, score_encoded, train_encoded, vocabulary
from sojourn.llm.near_duplicates import near_duplicates
from sojourn.llm.page_text import extract_main_text
from sojourn.llm.quality_rules import fit_ranges, judge, measure
from sojourn.llm.scratch import saved
from sojourn.llm.source_mix import mix_sources
from sojourn.llm.whitening import fit_whitening, whiten, whole_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the number of edited words."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it passes the rules of its language and source."""
    measured = saved(measure(table(spark, data_dir, "documents")))
    return judge(measured, fit_ranges(measured))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of each document, and the one document kept of each."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2)
    model = learn_languages(docs.where("not held_out").select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of each document under a network trained on the corpus."""
    docs = table(spark, data_dir, "documents")
    words = vocabulary(docs)
    texts = encoded(docs, words)
    return score_encoded(texts, words, train_encoded(texts))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    return remove_repeated_passages(table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in training order, every source at its target weight."""
    return mix_sources(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 16 largest principal components, scaled to variance 1.

    ``deviation`` is null where it doesn't fit into a long; ``exact_deviation`` always holds it.
    """
    vectors = whole_vectors(table(spark, data_dir, "embeddings")).select("vec_id", "x")
    found = whiten(vectors, fit_whitening(vectors))
    return found.withColumns({"deviation": F.col("deviation").try_cast("long"), "exact_deviation": F.col("deviation")})


def token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to.

    The tokenizer file is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names, unless given.
    """
    tokenizer = BytePairs(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = encode_and_decode(table(spark, data_dir, "documents"), tokenizer)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))

"""Removal of passages that repeat across documents, by runs of whole lines.

A passage is a run of lines that is long enough. From every line on, the shortest
such run is taken, and up to every line as well. These runs depend on nothing but
their own lines, so two documents that share a passage share all runs inside it,
whatever stands around it, and the runs cover the passage from its first line to
its last. The first document with a run keeps it; the others lose its lines.

Near copies of a whole document also repeat its passages. A document whose set of
five-word shingles is at least 75 % alike to that of the passage's first document
keeps the passage, since near-duplicate detection removes one of the two.

Runs are compared by SHA-256 digests, taken while the texts are read first. What is
joined to texts grows with the documents, so those joins never broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.scratch import merged, saved
from sojourn.llm.text import let, words

SHINGLE = 5
NEAR_COPY_PERCENT = 75


def _lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _run_text(lines: Column, run: Column) -> Column:
    """The lines from ``run.first`` to ``run.last`` without empty ones."""
    return F.array_join(F.filter(F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1),
                                 lambda x: x != ""), "\n")


def _shortest_runs(lines: Column, min_chars: int) -> Column:
    """(first, last, digest) of the shortest runs of ``min_chars`` characters from and up to each line.

    Empty lines are passed over. Line feeds between lines count as characters.
    """
    # One match for each line that has enough text from its start on; matches overlap.
    pattern = rf"(?<![^\n])(?=((?s:.){{{min_chars}}}[^\n]*))"
    filled = F.filter(F.transform(lines, lambda x, i: F.when(x != "", i)), lambda i: i.isNotNull())
    found = F.regexp_extract_all(F.array_join(F.filter(lines, lambda x: x != ""), "\n"),
                                 F.lit(pattern), F.lit(1))
    ends = F.transform(found, lambda t, i: i + F.length(t) - F.length(F.translate(t, "\n", "")))

    def from_line(at: Column, ends: Column, i: Column) -> Column:
        # Up to the line where the next line's own run is long enough, this start is the latest.
        last = F.greatest(F.get(ends, i), F.coalesce(F.get(ends, i + 1), F.size(at)) - 1)
        return F.transform(F.sequence(F.get(ends, i), last), lambda j: F.struct(
            F.get(at, i).alias("first"), F.get(at, j).alias("last")))

    runs = let(filled, lambda at: let(ends, lambda e: F.flatten(
        F.transform(e, lambda _, i: from_line(at, e, i)))))
    return F.transform(runs, lambda r: F.struct(
        r["first"].alias("first"), r["last"].alias("last"),
        F.unhex(F.sha2(_run_text(lines, r), 256)).alias("digest")))


def shingle_set(text: Column) -> Column:
    """Hashes of the distinct five-word shingles of ``text``, A-Z lower-cased.

    Shorter texts have one shingle of all their words; texts without words none.
    """
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    hashes = F.transform(words(lower), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.array_distinct(F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE)])),
        F.lit(1), F.greatest(F.size(h) - (SHINGLE - 1), F.least(F.size(h), F.lit(1))))))


def _near_copies(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (doc_id, owner) of documents whose full shingle sets are alike."""
    involved = pairs.select(F.explode(F.array("doc_id", "owner")).alias("doc_id")).distinct()
    sets = saved(docs.join(involved.hint("merge"), "doc_id", "left_semi")
                 .select("doc_id", shingle_set(F.col("text")).alias("shingles")))
    sizes = sets.select("doc_id", F.size("shingles").alias("n"))
    # Sets of too different size cannot be alike.
    close = (merged(merged(pairs, sizes, "doc_id"),
                    sizes.select(F.col("doc_id").alias("owner"), F.col("n").alias("m")), "owner")
             .where(100 * F.least("n", "m") >= NEAR_COPY_PERCENT * F.greatest("n", "m"))
             .select("doc_id", "owner"))
    both = F.size(F.array_intersect("shingles", "owned"))
    return (merged(merged(close, sets, "doc_id"),
                   sets.select(F.col("doc_id").alias("owner"), F.col("shingles").alias("owned")), "owner")
            .where(100 * both >= NEAR_COPY_PERCENT * (F.size("shingles") + F.size("owned") - both))
            .select("doc_id", "owner"))


def repeated_lines(docs: DataFrame, min_chars: int = 160) -> DataFrame:
    """Lines to take out: doc_id and the line numbers (from 0) covered by repeated passages.

    A passage is a run of consecutive lines with at least ``min_chars``
    characters that an earlier document (by doc_id) contains too. Near copies of
    the first document with a passage keep it.
    """
    runs = saved(docs.select("doc_id", F.inline(let(
        _lines_of(F.col("text")), lambda lines: _shortest_runs(lines, min_chars)))))
    # Written first, so that Spark can split the join where one passage is very common.
    owners = saved(runs.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
                   .where("owner < latest").drop("latest"))
    repeated = saved(merged(runs, owners, "digest").where("doc_id != owner")
                     .groupBy("doc_id", "owner").agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    copied = (merged(repeated, _near_copies(docs, repeated.select("doc_id", "owner")),
                     ["doc_id", "owner"], "left_anti")
              .select("doc_id", F.inline("runs")))
    return (copied.select("doc_id", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def remove_repeated_passages(docs: DataFrame, min_chars: int = 160) -> DataFrame:
    """``docs`` without the lines of passages that an earlier document holds.

    Adds n_removed_lines. Documents without such a passage, null and empty texts
    included, are returned as they are; n_chars, if present, follows the text.
    """
    docs = docs.drop("n_removed_lines")
    taken = saved(repeated_lines(docs, min_chars)).select("doc_id", F.col("lines").alias("_gone"))
    left = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda x, i: ~F.array_contains(F.col("_gone"), i)), "\n")
    out = (docs.join(taken.hint("merge"), "doc_id", "left")
           .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
           .withColumn("n_removed_lines", F.coalesce(F.size("_gone"), F.lit(0))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns, "n_removed_lines")

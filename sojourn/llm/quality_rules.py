"""Quality rules whose cutoffs follow the text each language and source really has.

Two base rules apply everywhere: a document needs some words, and it must not
repeat itself too much. Every other cutoff is adaptive. Each measure is
summarised by a KLL quantile sketch per (language, source); sketches merge, so
sparse groups fall back on the merged sketch of their language and then of the
corpus. A document fails when a measure lies far outside its group's middle
half.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.scratch import saved
from sojourn.llm.text import WORD_BREAK_PATTERN, WORD_BREAKS, let, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"

# Measure -> the least width its middle half is given. Groups whose documents are
# almost all alike would otherwise reject every small deviation.
MEASURES = {"word_length": 0.5, "symbol_rate": 0.03, "capital_rate": 0.03, "dup_line_rate": 0.08}


def window_hashes(hashes: Column, size: int) -> Column:
    """For each position, a hash of the ``size`` values from there on (a power of two).

    Each step joins neighbouring hashes of half the span.
    """
    def paired(span: int) -> Callable[[Column], Column]:
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + span)))

    span = 1
    while span < size:
        hashes = let(hashes, paired(span))
        span *= 2
    return hashes


def repeated_window_words(word_list: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside ``size``-word windows that occur at least twice in ``word_list``."""
    windows = let(F.transform(word_list, lambda w: F.xxhash64(w)),
                  lambda h: F.slice(window_hashes(h, size), F.lit(1),
                                    F.greatest(F.size(h) - (size - 1), F.lit(0))))

    def covered(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(
            found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))
        return F.aggregate(
            repeated,
            F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"),
                                    (acc["n"] + F.least(F.lit(size), i - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
               .otherwise(covered(w)))


def measure(docs: DataFrame, carry: bool = False) -> DataFrame:
    """doc_id, lang and source of ``docs`` with the counts and rates of each text.

    Null or blank text has 0 for every count and null rates, and fails the base
    rules. Other columns of ``docs`` are not carried along, unless ``carry`` asks
    for the whole row as the struct ``document``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"),
                     lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != "")
    counts = let(words(text), lambda w: let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, WORD_BREAK_PATTERN, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(CAPITALS)).cast("long").alias("n_capitals"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).cast("long").alias("n_repeat_words"))))

    def rate(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    # A generator computes the counts once; plain columns would repeat them per use.
    whole = [F.struct(*docs.columns).alias("document")] if carry else []
    return (docs.select("doc_id", "lang", "source", *whole, F.inline(F.array(counts)))
            .withColumns({
                "word_length": rate("word_chars", "n_words"),
                "symbol_rate": rate("n_symbols", "word_chars"),
                "capital_rate": rate("n_capitals", "word_chars"),
                "dup_line_rate": rate("n_dup_lines", "n_lines"),
            })
            .withColumn("base_failed",
                        (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def fit_ranges(measured: DataFrame, reach: float = 4.0, min_group: int = 200,
               sketch_k: int = 200) -> DataFrame:
    """Accepted range of each measure per (lang, source), from mergeable quantile sketches.

    The range reaches ``reach`` times the width of the middle half beyond it.
    Groups with fewer than ``min_group`` documents take the range of their
    language, and languages with fewer take that of the corpus.
    """
    healthy = measured.where(~F.col("base_failed"))
    sketches = saved(healthy.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(sketch_k)).alias(m) for m in MEASURES]))
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def ranges(sketch_rows: DataFrame, prefix: str) -> DataFrame:
        out = {}
        for m, least in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            width = F.greatest(high - low, F.lit(least))
            out[m] = F.struct((low - reach * width).alias("low"), (high + reach * width).alias("high"))
        return sketch_rows.select(
            *[c for c in ("lang", "source") if c in sketch_rows.columns],
            F.when(F.col("n") >= (min_group if prefix != "all" else 0),
                   F.struct(*[v.alias(m) for m, v in out.items()])).alias(prefix))

    groups = ranges(sketches, "own")
    languages = ranges(sketches.groupBy("lang").agg(*merged), "language")
    corpus = ranges(sketches.groupBy(F.lit(1).alias("_one")).agg(*merged), "all")
    language = languages.withColumnRenamed("lang", "_lang")
    return saved(groups.join(language, F.col("lang").eqNullSafe(F.col("_lang")), "left")
                 .join(corpus, F.lit(True), "left")
                 .select("lang", "source",
                         F.coalesce("own", "language", "all").alias("accepted")))


def judge(measured: DataFrame, ranges: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: passes the base rules and lies in its group's ranges.

    A document of a group without ranges (no healthy document) is judged by the
    base rules alone.
    """
    r = ranges.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "accepted")
    inside = reduce(lambda a, b: a & b, [
        F.coalesce(F.col(m).between(F.col(f"accepted.{m}.low"), F.col(f"accepted.{m}.high")),
                   F.lit(True)) for m in MEASURES])
    return (measured.join(r, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .drop("_lang", "_source", "accepted"))

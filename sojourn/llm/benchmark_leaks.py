"""Benchmark passages in documents, edited ones included.

Windows as long as an item are embedded by the CGK random walk: a shared random
function decides after each word whether to step on or repeat it, which turns a
small edit distance into a small Hamming distance. Hashes of a few sampled steps
make the keys of a locality-sensitive index; repeating walk and sample raises the
chance that a changed passage meets its item to the target recall. Matches are
confirmed by the exact word edit distance.

Windows are embedded only where enough word triples occur in some item of that length: each
edit destroys at most three of an item's triples, so no passage within the edit
limit is lost. Of neighbouring windows those with the most such triples count, all of
them if they are level, as inside a longer known text. The triples are kept as a
bitmap sized by their number; if it is full, more windows are embedded, not fewer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.scratch import saved
from sojourn.llm.word_hashes import MIX, WordHashes, joined, mixed

WORD = re.compile(r"\w+")
GRAM = 3
# Bits of the bitmap for each triple, and the logarithms of its least and largest size (128 MB).
BITS_PER_GRAM = 16
LEAST_BITS, MOST_BITS = 20, 30
SLICE_BITS = 19
REPEATS = 24
SAMPLED_STEPS = 2
EDIT_SHARE = 0.2
LENGTH_STEP = 1.2


def normal_words(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the words of ``text`` without case and punctuation."""
    return hashes.of([w.encode("utf-8", "replace") for w in WORD.findall((text or "").lower())])


def length_class(n: int) -> int:
    """Window length for items of ``n`` words: the next power of LENGTH_STEP below, at least 3."""
    size = GRAM
    while max(size + 1, int(size * LENGTH_STEP)) <= n:
        size = max(size + 1, int(size * LENGTH_STEP))
    return size


def sized(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of word triples as parts of items of one length class."""
    return mixed(grams + np.uint64(size) * MIX)


def is_known(grams: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each of ``grams``."""
    bit = grams >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1


def least_known(size: int) -> int:
    """Fewest known triples in a window of ``size`` words within the edit limit."""
    return max(1, size - GRAM + 1 - GRAM * (1 + int(EDIT_SHARE * size)))


def window_starts(hit: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words to embed; ``hit`` marks known triples."""
    least = least_known(size)
    sums = np.append(0, np.cumsum(hit, dtype=np.int64))
    if sums[-1] < least:
        return np.empty(0, np.int64)
    at = np.arange(len(hit))
    n = sums[np.minimum(at + size - GRAM + 1, len(hit))] - sums[:-1]
    # A changed passage also starts at or shortly before a stretch of known triples.
    begins = hit > np.append(0, hit[:-1])
    peak = (n >= np.append(0, n[:-1])) & (n >= np.append(n[1:], 0))
    return np.flatnonzero((n >= least) & (begins | peak))


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """REPEATS keys for each window of ``size`` words from ``starts`` on, as a matrix.

    The walk takes 2 * ``size`` steps, which cross about the whole window.
    """
    draw = np.random.default_rng(size)
    padded = np.append(words, np.zeros(size, np.uint64))
    salts = mixed(np.arange(2 * size * REPEATS, dtype=np.uint64) * MIX).reshape(2 * size, REPEATS)
    keys = np.empty((len(starts), REPEATS), np.uint64)
    for r in range(REPEATS):
        sampled = set(draw.choice(2 * size, SAMPLED_STEPS, replace=False).tolist())
        at = np.zeros(len(starts), np.int64)
        key = np.full(len(starts), size * REPEATS + r, np.uint64)
        for step in range(max(sampled) + 1):
            word = np.where(at < size, padded[starts + np.minimum(at, size - 1)], np.uint64(0))
            if step in sampled:
                key = mixed(key * MIX + word)
            at += (mixed(word ^ salts[step, r]) >> np.uint64(63)).astype(np.int64)
        keys[:, r] = key
    return keys


def item_distance(item: np.ndarray, words: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some part of ``words``."""
    at = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = k
        new[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(new - at) + at
    return int(row.min())


def _item_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["text"], strict=True):
            words = normal_words(text, hashes)
            if len(words) >= GRAM:
                size = length_class(len(words))
                keys = walk_keys(words, np.zeros(1, np.int64), size)[0].view(np.int64)
                rows.append((item, size, words.view(np.int64), np.unique(np.r_[grams := joined(words, GRAM), sized(grams, size)]).view(np.int64), keys))
        yield pd.DataFrame(rows, columns=["item_id", "size", "item_words", "grams", "keys"])


def _bitmap_slice(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << SLICE_BITS, bool)
    bits[rows["bit"].to_numpy()] = True
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of ``items`` (item_id, text) found in ``docs`` (doc_id, text).

    One row per document and item: doc_id, item_id, first_word (of the best
    window, from 0), edits and item_length in words. An item counts as found if
    at most a fifth of its words are edited. Items of fewer than three words, and
    null or empty texts, match nothing.
    """
    spark = docs.sparkSession
    known = saved(items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInPandas(
        _item_rows, "item_id long, size int, item_words array<long>, grams array<long>, keys array<long>"))
    grams = known.select(F.explode("grams").alias("g"))
    wanted = BITS_PER_GRAM * grams.agg(F.approx_count_distinct("g")).first()[0]
    log_bits = min(MOST_BITS, max(LEAST_BITS, wanted.bit_length()))
    bit = F.shiftrightunsigned("g", 64 - log_bits)
    slices = (grams.select(F.shiftright(bit, SLICE_BITS).alias("slice"), F.pmod(bit, F.lit(1 << SLICE_BITS)).alias("bit"))
              .distinct().groupBy("slice").applyInPandas(_bitmap_slice, "slice long, bits binary"))
    bitmap = np.zeros((1 << (log_bits - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for row in slices.collect():
        bitmap[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bitmap.ravel())
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, known_grams = WordHashes(), shared.value
        for batch in batches:
            found: dict[int, list] = {size: [] for size in sizes}
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = normal_words(text, hashes)
                grams = joined(words, GRAM)
                some = np.flatnonzero(is_known(grams, known_grams))
                for size in sizes:
                    if len(some) < least_known(size):
                        continue
                    hit = np.zeros(len(grams), np.uint8)
                    hit[some] = is_known(sized(grams[some], size), known_grams)
                    for start in window_starts(hit, size):
                        low, high = max(0, start - size // 4), start + int(size * 1.75) + 2
                        found[size].append((doc, start, words[start:start + size], words[low:high]))
            for size, rows in found.items():
                if rows:
                    flat = np.zeros((len(rows), size), np.uint64)
                    for i, row in enumerate(rows):
                        flat[i, :len(row[2])] = row[2]
                    keys = walk_keys(flat.ravel(), np.arange(len(rows)) * size, size)
                    yield pd.DataFrame({"doc_id": [r[0] for r in rows], "first_word": [r[1] for r in rows],
                                        "place": [r[1] // max(1, size // 4) for r in rows],
                                        "around": [r[3].view(np.int64) for r in rows],
                                        "keys": list(keys.view(np.int64))})

    @F.pandas_udf("int")
    def edits(item: pd.Series, around: pd.Series) -> pd.Series:
        return pd.Series([item_distance(a, b) for a, b in zip(item, around, strict=True)], dtype="int32")

    placed = docs.select("doc_id", "text").mapInPandas(
        windows, "doc_id long, first_word long, place long, around array<long>, keys array<long>")
    # Windows that start within a quarter of their length share the words around them, so one is compared.
    met = (placed.select("doc_id", "first_word", "place", "around", F.explode("keys").alias("key"))
           .join(known.select("item_id", "item_words", F.explode("keys").alias("key")), "key")
           # Each word of the item that is nowhere around takes an edit at least.
           .where(F.size(F.array_except("item_words", "around")) <= EDIT_SHARE * F.size("item_words"))
           .groupBy("doc_id", "item_id", "place")
           .agg(F.min("first_word").alias("first_word"), F.min_by("around", "first_word").alias("around"), F.first("item_words").alias("item_words")))
    return (met.withColumn("edits", edits("item_words", "around"))
            .withColumn("item_length", F.size("item_words"))
            .where(F.col("edits") <= EDIT_SHARE * F.col("item_length"))
            .groupBy("doc_id", "item_id")
            .agg(F.min(F.struct("edits", "first_word", "item_length")).alias("best"))
            .select("doc_id", "item_id", "best.first_word", "best.edits", "best.item_length"))

"""Groups the spelling variants of a vocabulary: words one letter apart.

Every deletion, and every replacement by an earlier letter, of each word is looked up
in Bloom filters of the whole vocabulary. That finds each pair of near words from one
of its two sides. Only edits that a filter knows are shuffled, to an exact join with
the vocabulary that removes the false ones. The filters' blocks lie side by side, one
shard for each word length, and are broadcast in stretches of a fixed size, so that a
vocabulary of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.scratch import saved
from sojourn.llm.word_hashes import mixed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters of words: a to z and U+00C0 to U+00FF.
LETTERS = np.array([*map(ord, LOWER), *range(0xC0, 0x100)], np.uint32)
# A block is a 64-bit word; each vocabulary word sets four bits of one block.
BITS_PER_WORD = 24
SLICE = 1 << 16
# Slices broadcast at a time: 64 MB.
SLICES_AT_ONCE = 128
# Letters whose edits are looked up at once.
PIECE = 50_000
# Each form is ten times as frequent as its word, so no chain of forms is longer than this.
LONGEST_CHAIN = 19


def letter_runs(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """doc_id and word for each run of at least ``least_letters`` letters in ``text``, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least_letters},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its number of rows in ``words``, for long and frequent enough words."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length: their places in ``words`` and their letters' numbers, one row each."""
    lengths = words.str.len().to_numpy()
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        step = max(1, PIECE // int(size))
        for k in range(0, len(at), step):
            some = at[k:k + step]
            codes = np.array(words.iloc[some].tolist(), f"<U{size}").view(np.uint32).reshape(len(some), size)
            yield some, np.searchsorted(LETTERS, codes)


def part(position: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter at a position adds to its word's hash."""
    return mixed((position.astype(np.uint64) << np.uint64(7)) + letter.astype(np.uint64) + np.uint64(1))


def place(sums: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and bits of words with these hashes, in a shard of ``blocks`` from ``first`` on."""
    h = mixed(sums)
    block = first + ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    one, six = np.uint64(1), np.uint64(63)
    return block, reduce(np.bitwise_or, (one << (h >> np.uint64(k) & six) for k in (0, 6, 12, 18)))


def shards(vocabulary: DataFrame) -> dict[int, tuple[int, int]]:
    """First block and number of blocks for the words of each length."""
    out, first = {}, 0
    for size, n in sorted(vocabulary.groupBy(F.length("word")).count().collect()):
        blocks = -(-n * BITS_PER_WORD // 64)
        out[size] = (first, blocks)
        first += blocks
    return out


def filter_slices(vocabulary: DataFrame, shard: dict[int, tuple[int, int]]) -> DataFrame:
    """slice (number) and blocks (binary) of the vocabulary's filters."""
    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, letters in by_length(batch["word"]):
                size = letters.shape[1]
                block, mask = place(part(np.arange(size), letters).sum(axis=1, dtype=np.uint64), *shard[size])
                yield pd.DataFrame({"slice": block // SLICE, "block": block % SLICE, "mask": mask.view(np.int64)})

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(SLICE, np.uint64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["mask"].to_numpy().view(np.uint64))
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "blocks": [blocks.tobytes()]})

    return (vocabulary.select("word").mapInPandas(bits, "slice long, block long, mask long")
            .groupBy("slice").applyInPandas(fill, "slice long, blocks binary"))


def known_edits(letters: np.ndarray, shard: dict[int, tuple[int, int]], first: int,
                blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of ``letters`` and edited letters that the filter blocks from ``first`` on may hold."""
    n, size = letters.shape
    position = np.arange(size)
    parts = part(position, letters)
    whole = parts.sum(axis=1, dtype=np.uint64)

    def found(sums: np.ndarray, length: int) -> np.ndarray:
        block, mask = place(sums, *shard[length])
        block -= first
        inside = np.flatnonzero((block >= 0) & (block < len(blocks)))
        return inside[blocks[block[inside]] & mask[inside] == mask[inside]]

    if size - 1 in shard:
        # Of equal neighbours only the first is deleted: the others give the same word.
        row, at = np.nonzero(np.c_[np.ones(n, bool), letters[:, 1:] != letters[:, :-1]])
        moved = part(np.maximum(position - 1, 0), letters)
        before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
        after = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)
        hit = found((before + after)[row, at], size - 1)
        row, at = row[hit], at[hit]
        rest = np.arange(size - 1)
        for k in range(0, len(row), step := max(1, PIECE // size)):
            r, a = row[k:k + step, None], at[k:k + step, None]
            yield row[k:k + step], letters[r, rest + (rest >= a)]
    others, flat = (whole[:, None] - parts).ravel(), letters.ravel()
    for k in range(0, n * size, PIECE):
        times = flat[k:k + PIECE]
        source = k + np.repeat(np.arange(len(times)), times)
        letter = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
        hit = found(others[source] + part(source % size, letter), size)
        source, letter = source[hit], letter[hit]
        for j in range(0, len(source), step := max(1, PIECE // size)):
            s = source[j:j + step]
            edited = letters[s // size]
            edited[np.arange(len(s)), s % size] = letter[j:j + step]
            yield s // size, edited


def near_candidates(vocabulary: DataFrame) -> DataFrame:
    """word, n and near: an edit of the word that is probably in ``vocabulary``. Each pair comes up once."""
    shard = shards(vocabulary)
    slices = saved(filter_slices(vocabulary, shard))
    total = sum(blocks for _, blocks in shard.values())
    context = vocabulary.sparkSession.sparkContext

    def searched(low: int) -> DataFrame:
        rows = slices.where(F.col("slice").between(low, low + SLICES_AT_ONCE - 1)).collect()
        blocks = np.zeros((SLICES_AT_ONCE if len(rows) == SLICES_AT_ONCE else 1 + max(
            (r["slice"] - low for r in rows), default=0), SLICE), np.uint64)
        for r in rows:
            blocks[r["slice"] - low] = np.frombuffer(r["blocks"], np.uint64)
        sent = context.broadcast(blocks.ravel())

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                word, n = batch["word"].to_numpy(), batch["n"].to_numpy()
                for at, letters in by_length(batch["word"]):
                    for row, edited in known_edits(letters, shard, low * SLICE, sent.value):
                        near = np.ascontiguousarray(LETTERS[edited]).view(f"<U{edited.shape[1]}").ravel()
                        yield pd.DataFrame({"word": word[at[row]], "n": n[at[row]], "near": near.astype(object)})

        return saved(vocabulary.select("word", "n").mapInPandas(probe, "word string, n long, near string"))

    return reduce(DataFrame.unionByName, [searched(low) for low in range(0, -(-total // SLICE) or 1, SLICES_AT_ONCE)])


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the last form reached from each word of ``forms`` (word, form)."""
    reached = forms.select("word", F.col("form").alias("root"))
    steps = 1
    while steps < LONGEST_CHAIN and not reached.isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return reached


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Near words, form and root of each word of ``counts`` (word, n: distinct words of LETTERS).

    Two words are near if one inserted, deleted or replaced letter separates them.
    n_near counts a word's near words. Its form is the most frequent of them (of
    several, the first in code-point order) if that is at least ``times`` as frequent
    as the word, else null; form_n is the form's n. The root follows forms to the
    last one and is the word itself if it has no form.
    """
    vocabulary = saved(counts.select("word", "n"))
    other = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = near_candidates(vocabulary).join(other, "near")
    both = pairs.select(F.inline(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")).alias("best")),
        F.struct(F.col("near").alias("word"),
                 F.struct((-F.col("n")).alias("order"), F.col("word").alias("form")).alias("best")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    found = saved(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")))
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

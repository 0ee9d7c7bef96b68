"""Near-duplicate documents by a Hamming join on MinHash signatures.

Documents with equal shingle sets form one class, and only classes are compared.
A signature has 64 MinHash symbols of 16 bits, split into 16 chunks of four. If
two signatures differ in at most 31 symbols, some chunk differs in at most one,
so indexing each chunk with each single symbol left out finds every such pair.
Documents with similarity 0.75 differ in 16 symbols on average, and in more than
31 with a probability of about 1 in 100,000.

The index is read without listing all pairs of a bucket. Members are first
compared with one document for each bucket, its center. It is chosen for the company
it has in its buckets, so in a group of near copies it is the text closest to the
original. Only members in different components are left to compare. In
small buckets they are listed. In large ones each text is described by how it
differs from what is common around the center, and pairs are looked up by the
differences they share (see ``_looked_up``). Links are confirmed on full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.components import components
from sojourn.llm.scratch import merged, saved
from sojourn.llm.word_hashes import WordHashes, shingle_set

CHUNKS, SYMBOLS, SYMBOL_BITS = 16, 4, 16
MOST_DIFFERENT = CHUNKS * 2 - 1
LOW_BITS = 0x0001000100010001
LISTED_BUCKET = 4            # buckets up to this size are compared by listing their pairs
COMMON_SHARE = 32            # a shingle is common around a center if one in so many members has it,
LEAST_COMMON = 8             # and at least so many


def signature(shingles: np.ndarray) -> np.ndarray:
    """The chunks of the MinHash signature, four 16-bit symbols in each integer."""
    n = CHUNKS * SYMBOLS
    draws = np.random.default_rng(7).integers(0, 2**32, (2, n, 1), np.uint64).astype(np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 2048):
        part = (short[i:i + 2048] ^ draws[0]) * (draws[1] | np.uint32(1))
        np.minimum(least, part.min(axis=1), out=least)
    return (least ^ (least >> np.uint32(16))).astype(np.uint16).view(np.int64)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            s = shingle_set(text, hashes)
            rows.append((len(s), blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None,
                         signature(s) if len(s) else None))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [r[0] for r in rows],
                            "set_id": [r[1] for r in rows], "sig": [r[2] for r in rows]})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"],
                            "shingles": [shingle_set(t, hashes).view(np.int64) for t in batch["text"]]})


def _different_symbols(a: Column, b: Column) -> Column:
    """Symbols that differ between two signatures."""
    def folded(x: Column, shift: int) -> Column:
        return F.transform(x, lambda v: v.bitwiseOR(F.shiftrightunsigned(v, shift)))

    # Afterwards the lowest bit of each symbol tells whether any of its bits differs.
    differing = reduce(folded, (8, 4, 2, 1), F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0),
                       lambda n, v: n + F.bit_count(v.bitwiseAND(F.lit(LOW_BITS))))


def _index(signatures: DataFrame) -> DataFrame:
    """key and id: every chunk of every signature with each symbol left out."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(SYMBOLS):
            kept = ~(0xFFFF << (SYMBOL_BITS * left_out)) & (2**64 - 1)
            kept = kept - 2**64 if kept >= 2**63 else kept
            keys.append(F.xxhash64(F.lit(chunk * SYMBOLS + left_out),
                                   F.get("sig", F.lit(chunk)).bitwiseAND(F.lit(kept))))
    return signatures.select("id", F.explode(F.array(*keys)).alias("key"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right, strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    of = {c: sets.select(F.col("id").alias(c), F.col("shingles").alias("of_" + c)) for c in "ab"}
    return saved(merged(merged(pairs, of["a"], "a"), of["b"], "b")
                 .where(similar("of_a", "of_b")).select("a", "b"))


def differences(x: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What only one of two sets has: first what ``x`` adds, then what it lacks, in the order of ``common``."""
    return np.concatenate([np.setdiff1d(x, common, assume_unique=True), common[~np.isin(common, x)]])


def _looked_up(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, center, component, main) that link all components that can be linked.

    With D(x) for the differences of x from the common shingles around a center,
    two sets differ in |D(x)| + |D(y)| - 2 |D(x) & D(y)| shingles. They are similar
    if that is at most (100 - percent) / (100 + percent) of their summed sizes, or

        excess(x) + excess(y) <= 2 (100 + percent) |D(x) & D(y)|
        where excess(x) = (100 + percent) |D(x)| - (100 - percent) |x|.

    If the left side is at most 0, both texts are also similar to the text of least
    excess, so one pair with that text does for each. All other pairs share
    differences, and the more the larger their excess. Both have one of these among
    their first differences, rare ones first, and are looked up by it.
    """
    @F.pandas_udf("array<long>")
    def differing(x: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([differences(a, b) for a, b in zip(x, common, strict=True)])

    whole, rest = 100 + percent, 100 - percent
    placed = merged(members, sets, "id")
    sizes = members.groupBy("center").agg(F.count("*").alias("members"))
    # At most COMMON_SHARE times the mean size of the members' sets for each center.
    common = (merged(placed.select("center", F.explode("shingles").alias("s")).groupBy("center", "s")
                     .agg(F.count("*").alias("n")), sizes, "center")
              .where((F.col("n") >= LEAST_COMMON) & (F.col("n") * COMMON_SHARE >= F.col("members")))
              .groupBy("center")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "s"))).alias("common")))
    placed = saved(merged(placed, common, "center", "left")
                   .withColumn("own", differing("shingles", F.coalesce("common.s", F.array().cast("array<long>"))))
                   .select("id", "center", "component", (F.col("component") != F.col("main")).alias("odd"), "own",
                           (whole * F.size("own") - rest * F.size("shingles")).alias("excess")))
    least = placed.groupBy("center").agg(
        F.min(F.struct("excess", "id", "component")).alias("best"),
        F.min(F.when(F.col("odd"), F.col("excess"))).alias("least_odd"))
    placed = merged(placed, least, "center")
    central = (placed.where("component != best.component and excess + best.excess <= 0")
               .select(F.col("id").alias("a"), F.col("best.id").alias("b")))

    def first(side: DataFrame, other: str, name: str) -> DataFrame:
        """One row for each difference that may be the first of those shared with a set of excess ``other``."""
        shared = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col(other)) / (2 * whole)))
        some = F.slice("own", F.lit(1), F.greatest(F.size("own") - shared + 1, F.lit(0)).cast("int"))
        return (side.select("center", F.col("id").alias(name), F.col("component").alias("c" + name),
                            F.col("excess").alias("e" + name), F.size("own").alias("size"),
                            F.posexplode(some).alias("i", "s"))
                .withColumn("left_" + name, F.col("size") - F.col("i")).drop("size", "i"))

    asks = first(placed.where("odd"), "best.excess", "a")
    gives = first(placed.where("least_odd is not null"), "least_odd", "b")
    enough = F.col("ea") + F.col("eb") <= 2 * whole * F.least("left_a", "left_b")
    alike = merged(asks.withColumnsRenamed({"center": "center_a", "s": "s_a"}), gives,
                   (F.col("center_a") == F.col("center")) & (F.col("s_a") == F.col("s"))
                   & (F.col("ca") != F.col("cb")) & enough).select("a", "b")
    return central.unionByName(alike)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Component of each document of ``docs`` (doc_id, text) under shingle similarity.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links of Jaccard similarity of at least ``percent`` %) and kept, which is
    true for one document of each component. Texts without words are linked with
    nothing.
    """
    features = saved(docs.select("doc_id", "text").mapInPandas(
        _features, "doc_id long, n_shingles long, set_id binary, sig array<long>"))
    classes = saved(features.where("n_shingles > 0").groupBy("set_id")
                    .agg(F.min("doc_id").alias("id"), F.first("sig").alias("sig")))
    signatures = classes.select("id", "sig")
    index = _index(signatures)
    index = saved(merged(index, index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    company = index.groupBy("id").agg(F.sum("n").alias("company"))
    centers = merged(index, company, "id").groupBy("key").agg(
        F.max(F.struct("company", "id")).alias("most")).select("key", F.col("most.id").alias("center"))
    # Members that lost the same original shingle may share a bucket without the original:
    # each bucket takes the center that most of its members meet most often.
    usual = merged(index, centers, "key").groupBy("id").agg(F.mode("center", True).alias("usual"))
    votes = merged(index, usual, "id").groupBy("key", "usual").agg(F.count("*").alias("votes"))
    centers = votes.groupBy("key").agg(F.max(F.struct("votes", "usual")).alias("most"))
    index = saved(merged(index, centers.select("key", F.col("most.usual").alias("center")), "key"))
    sets = saved(merged(docs.select("doc_id", "text"), index.select(F.col("id").alias("doc_id")).distinct(),
                        "doc_id", "left_semi")
                 .mapInPandas(_sets, "id long, shingles array<long>"))

    def close(pairs: DataFrame) -> DataFrame:
        of = {c: signatures.select(F.col("id").alias(c), F.col("sig").alias("sig_" + c)) for c in "ab"}
        return (merged(merged(pairs, of["a"], "a"), of["b"], "b")
                .where(_different_symbols(F.col("sig_a"), F.col("sig_b")) <= MOST_DIFFERENT)
                .select("a", "b"))

    stars = saved(close(index.where("id != center").select(
        F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b")).distinct()))
    found = saved(components(_confirmed(stars, sets, percent)))

    # What is left: bucket members outside the component of the bucket's center.
    node = found.select(F.col("node").alias("id"), "component")
    placed = merged(index, node, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = (merged(placed, node.select(F.col("id").alias("center"), F.col("component").alias("main")), "center", "left")
              .withColumn("main", F.coalesce("main", "center")))
    placed = saved(merged(placed, placed.where("component != main").select("key").distinct(), "key", "left_semi"))
    listed = placed.where(F.col("n") <= LISTED_BUCKET)
    odd = listed.where("component != main").select("key", F.col("id").alias("a"), F.col("component").alias("ca"))
    other = listed.select("key", F.col("id").alias("b"), F.col("component").alias("cb"))
    members = (placed.where((F.col("n") > LISTED_BUCKET) & (F.col("id") != F.col("center")))
               .select("id", "center", "component", "main").distinct())
    late = (merged(odd, other, "key").where("ca != cb").select("a", "b")
            .unionByName(_looked_up(members, sets, percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    late = merged(late, stars, ["a", "b"], "left_anti")
    late = _confirmed(close(late), sets, percent)
    found = saved(components(
        late.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))))
    return (merged(merged(features, classes.select("set_id", "id"), "set_id", "left"),
                   found.select(F.col("node").alias("id"), "component"), "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))

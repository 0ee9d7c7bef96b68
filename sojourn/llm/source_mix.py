"""Training order that holds each source at its target weight, by Pfair scheduling.

The documents of a source form blocks. Block j of a source with weight w may
start at slot floor(j / w) and is due at slot ceil((j + 1) / w); of the blocks
that may start, each slot takes the one due first. Every source then stays
within one block of its weight at every point. With weights in whole shares of a
period the schedule repeats, so one period places all blocks at once. The period is
long, so that a share differs from its weight by less than one slot in 100,000.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.scratch import saved


def whole_shares(weights: dict, period: int) -> dict:
    """``weights`` as whole shares of ``period`` slots (largest remainders), at least one each."""
    total = sum(map(Fraction, weights.values()))
    exact = {k: Fraction(w) * period / total for k, w in weights.items()}
    out = {k: max(1, int(x)) for k, x in exact.items()}
    by_need = sorted(exact, key=lambda k: (out[k] - exact[k], str(k)))
    left = period - sum(out.values())
    for k in by_need[:max(left, 0)]:
        out[k] += 1
    while left < 0:   # tiny weights were raised to one slot, which the largest shares give up
        out[max(out, key=out.__getitem__)] -= 1
        left += 1
    return out


def pfair_slots(counts: dict) -> list:
    """The source of each slot of one period; ``counts`` gives its blocks per period."""
    period = sum(counts.values())
    release = [(0, str(k), k, 0) for k in counts]
    heapq.heapify(release)
    due, order = [], []
    for slot in range(period):
        while release and release[0][0] <= slot:
            _, name, k, j = heapq.heappop(release)
            heapq.heappush(due, (-(-(j + 1) * period // counts[k]), name, k, j))
        _, name, k, j = heapq.heappop(due)
        order.append(k)
        if j + 1 < counts[k]:
            heapq.heappush(release, ((j + 1) * period // counts[k], name, k, j + 1))
    return order


def mix_sources(docs: DataFrame, weights: dict | None = None, block_docs: int = 64,
                period: int = 100_000, temperature: float = 0.5) -> DataFrame:
    """``docs`` with mix_position, the order in which training should read them.

    ``weights`` maps sources to target weights. Sources it leaves out, and all
    sources without it, get their number of documents to the power of
    ``temperature``. No document is dropped or repeated: once a source is used
    up, the others go on in their proportions. Positions are unique and rise, but
    leave gaps where a source is used up. Null is a source of its own, and equal
    rows share a position.
    """
    docs = docs.drop("mix_position")
    # Numbering by hash bucket spreads a source with many documents over tasks.
    keyed = saved(docs.select("doc_id", "source").distinct().withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(4096))))
    sizes = keyed.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("source", "bucket", (F.sum("n").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("n")).alias("before"))
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    wanted = {k: float((weights or {}).get(k, n ** temperature)) for k, n in totals.items()}
    counts = whole_shares(wanted, max(period, 10 * len(wanted))) if wanted else {}
    slots: dict = {k: [] for k in counts}
    for slot, k in enumerate(pfair_slots(counts)):
        slots[k].append(slot)
    spark = docs.sparkSession
    table = spark.createDataFrame([(k, v) for k, v in slots.items()], "source string, slots array<int>")
    length = sum(counts.values())
    in_bucket = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    per_period = F.size("slots")
    placed = (keyed.withColumn("rank", F.row_number().over(in_bucket) - 1)
              .join(before.withColumnRenamed("source", "_s").withColumnRenamed("bucket", "_b"),
                    F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")))
              .drop("_s", "_b").withColumn("rank", F.col("rank") + F.col("before"))
              .withColumn("block", F.floor(F.col("rank") / block_docs))
              .join(table.withColumnRenamed("source", "_t"), F.col("source").eqNullSafe(F.col("_t")))
              .withColumn("slot", F.floor(F.col("block") / per_period) * length
                          + F.get("slots", F.pmod("block", per_period).cast("int")))
              .select(F.col("doc_id").alias("_d"), F.col("source").alias("_s"),
                      (F.col("slot") * block_docs + F.pmod("rank", F.lit(block_docs)))
                      .alias("mix_position")))
    return (docs.join(placed, (F.col("doc_id") == F.col("_d")) & F.col("source").eqNullSafe(F.col("_s")))
            .drop("_d", "_s").orderBy("mix_position"))

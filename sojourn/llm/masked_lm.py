"""Document scores from a language model that sees both sides of each word.

A small network predicts every word from the words around it. A document's score
is its masked pseudo-likelihood: the sum of the log-probabilities of its words,
each given its neighbours. Fluent text scores high, and shuffled words low.

Word counts over the whole corpus give the vocabulary. Words outside it share
places in the network; each gets its place's probability times its own share of
the place's words in the corpus. Every task trains a copy
of the network on its share of the documents, and the copies are averaged, a
round at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.scratch import saved

SIDE = 2                    # neighbours seen on each side
WIDTH = 16
DIGITS = 64                 # a word is two digits of this base: first its class, then its place there
RARE = 256                  # places shared by all words outside the vocabulary
PIECE = 1 << 15             # words handled together
VOCABULARY = DIGITS * DIGITS - RARE - 1
REMEMBERED = 100_000        # words whose number a task keeps at hand
EDGE = DIGITS * DIGITS - 1  # stands for a neighbour beyond the text's ends
OFFSETS = [k for k in range(2 * SIDE + 1) if k != SIDE]     # places of a word's neighbours, from the leftmost one
SHAPES = {"words": (DIGITS * DIGITS, WIDTH), "sides": (2 * SIDE, WIDTH), "first": (WIDTH, DIGITS),
          "first_bias": (DIGITS,), "second": (WIDTH, DIGITS), "second_bias": (DIGITS, DIGITS)}


def starting_network() -> dict[str, np.ndarray]:
    draw = np.random.default_rng(3)
    return {k: (draw.normal(0, 0.3, shape) if len(shape) == 2 and "bias" not in k else np.zeros(shape))
            .astype(np.float32) for k, shape in SHAPES.items()}


def packed(network: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([network[k].ravel() for k in SHAPES])


def unpacked(values: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for k, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[k] = values[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return out


class Encoder(dict):
    """Number of each word; words outside the vocabulary share the rare places by length and letters."""

    def __missing__(self, word: str) -> int:
        place = VOCABULARY + (len(word) * 31 + sum(map(ord, word[-2:]))) % RARE
        if len(self) < REMEMBERED:
            self[word] = place
        return place

    def encode(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int16, len(found))


def split(text: str | None) -> list[str]:
    return (text or "").lower().split()


def unpacked_ids(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, np.int16)


def _batches(texts: list[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of all ``texts``, ``size`` at a time: their numbers, the row they stand in, and where.

    A row holds SIDE more places on both sides, and edges between texts.
    """
    gap = np.full(SIDE, EDGE, np.int16)
    row = np.concatenate([gap, *[part for ids in texts if len(ids) for part in (ids, gap)]]).astype(np.int64)
    places = np.flatnonzero(row != EDGE)
    for i in range(0, len(places), size):
        at = places[i:i + size]
        yield row[at], row[at[0] - SIDE:at[-1] + SIDE + 1], at - at[0]


def pieces(batches: Iterator[pd.DataFrame], column: str, read: Callable) -> Iterator[tuple[pd.DataFrame, list]]:
    """The rows of ``batches``, about PIECE words at a time, with what ``read`` makes of each value of ``column``."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for end, value in enumerate(batch[column], 1):
            texts.append(read(value))
            size += len(texts[-1])
            if size >= PIECE or end == len(batch):
                yield batch.iloc[start:end], texts
                texts, start, size = [], end, 0


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x - x.max(axis=0), out=x)
    x /= x.sum(axis=0)
    return x


def _forward(net: dict, ids: np.ndarray, row: np.ndarray, at: np.ndarray):
    """The row's vectors, each word's hidden values and digits, and in one column a word either digit's probabilities."""
    seen = net["words"].take(row, axis=0)
    n = len(row) - 2 * SIDE
    hidden = np.tanh(sum(side * seen[k:k + n] for k, side in zip(OFFSETS, net["sides"], strict=True)).take(at, axis=0))
    a, b = ids // DIGITS, ids % DIGITS
    first, second = net["first"].T @ hidden.T, net["second"].T @ hidden.T
    first += net["first_bias"][:, None]
    second += net["second_bias"].T.take(a, axis=1)
    return seen, hidden, a, b, _softmax(first), _softmax(second)


def word_scores(net: dict, texts: list[np.ndarray]) -> np.ndarray:
    """Log-probability of each word of ``texts`` given its neighbours."""
    out = [np.empty(0)]
    for ids, row, places in _batches(texts, 1024):
        _, _, a, b, p, q = _forward(net, ids, row, places)
        at = np.arange(len(a))
        out.append(np.log(p[a, at] + 1e-30) + np.log(q[b, at] + 1e-30))
    return np.concatenate(out)


def _subtract(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Take ``values`` from the ``rows`` of ``table``; rows may repeat."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")      # short integers sort fastest
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    table[ordered[first]] -= np.add.reduceat(values.take(order, axis=0), first, axis=0)


def learn(net: dict, texts: list[np.ndarray], rate: float, batch: int = 1024) -> None:
    """One pass of gradient descent over the words of ``texts``, in place."""
    for ids, row, places in _batches(texts, batch):
        order = np.argsort(ids.astype(np.uint16), kind="stable")    # words of a class side by side
        ids, places = ids[order], places[order]
        seen, hidden, a, b, p, q = _forward(net, ids, row, places)
        at = np.arange(len(a))
        p[a, at] -= 1
        q[b, at] -= 1
        step = np.float32(rate / len(a) ** 0.5)
        n = len(row) - 2 * SIDE
        back = np.zeros((n, WIDTH), np.float32)
        back[places] = step * (p.T @ net["first"].T + q.T @ net["second"].T) * (1 - hidden ** 2)
        hidden *= step
        net["first"] -= (p @ hidden).T
        net["first_bias"] -= step * p.sum(axis=1)
        net["second"] -= (q @ hidden).T
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        net["second_bias"][a[starts]] -= step * np.add.reduceat(q, starts, axis=1).T
        change = np.zeros_like(seen)
        for k, side in zip(OFFSETS, net["sides"], strict=True):
            change[k:k + n] += side * back
            side -= np.einsum("nw,nw->w", back, seen[k:k + n])
        _subtract(net["words"], row, change)


class Vocabulary(NamedTuple):
    numbers: dict[str, int]     # the most frequent words (at most VOCABULARY), numbered by frequency
    rare: DataFrame             # word and n, its count, for all others
    totals: dict[int, int]      # count of all words in each rare place


def vocabulary(docs: DataFrame) -> Vocabulary:
    """The words of all ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for text in batch["text"]:
                seen.update(split(text))
            yield pd.DataFrame({"word": seen.keys(), "n": seen.values()})

    counts = saved(docs.select("text").mapInPandas(count, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    numbers = {r["word"]: i for i, r in enumerate(top)}
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(known.value)
        for batch in batches:
            yield batch.assign(place=[encoder[w] for w in batch["word"]]).query(f"place >= {VOCABULARY}")

    rare = saved(counts.mapInPandas(place, "word string, n long, place int"))
    totals = {r["place"]: r["n"] for r in rare.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    return Vocabulary(numbers, rare.select("word", "n"), totals)


def encoded(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """A row number, doc_id, the numbers of all words (ids, packed) and the words outside the vocabulary (rare)."""
    known = docs.sparkSession.sparkContext.broadcast(words.numbers)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(known.value)
        for batch, texts in pieces(batches, "text", split):
            ids = [encoder.encode(t) for t in texts]
            rare = [[*compress(t, (i >= VOCABULARY).tolist())] for t, i in zip(texts, ids, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [i.tobytes() for i in ids], "rare": rare})

    return saved(docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, rare array<string>")
                 .withColumn("row", F.monotonically_increasing_id()))


def train(docs: DataFrame, words: Vocabulary, rounds: int = 2, share: int = 1,
          rate: float = 0.1) -> np.ndarray:
    """Network learned from every ``share``-th document by hash, as packed values."""
    return train_encoded(encoded(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), words), rounds, rate)


def train_encoded(texts: DataFrame, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """Network learned from all ``encoded`` texts, as packed values.

    Each task returns its copy of the network once. Copies are averaged in groups
    and then on the driver, which receives at most 16 of them.
    """
    values = packed(starting_network())
    for _ in range(rounds):
        start = texts.sparkSession.sparkContext.broadcast(values)

        def fit(batches: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            net, seen = unpacked(start.value.copy()), 0
            for _, ids in pieces(batches, "ids", unpacked_ids):
                learn(net, ids, rate)
                seen += sum(map(len, ids))
            if seen:
                yield pd.DataFrame({"seen": [float(seen)], "net": [packed(net).tobytes()]})

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, seen = 0.0, 0.0
            for batch in batches:
                for n, net in zip(batch["seen"], batch["net"], strict=True):
                    total, seen = total + n * np.frombuffer(net, np.float32).astype(float), seen + n
            if seen:
                yield pd.DataFrame({"seen": [seen], "net": [(total / seen).astype(np.float32).tobytes()]})

        kind = "seen double, net binary"
        copies = texts.select("ids").mapInPandas(fit, kind).repartition(16).mapInPandas(average, kind).collect()
        if copies:
            weight = np.array([r["seen"] for r in copies])
            values = (np.array([np.frombuffer(r["net"], np.float32) for r in copies])
                      * (weight / weight.sum())[:, None]).sum(axis=0).astype(np.float32)
    return values


def score_documents(docs: DataFrame, words: Vocabulary, values: np.ndarray) -> DataFrame:
    """doc_id, n_tokens, log_likelihood (the sum over all words) and mean_log_likelihood.

    Texts without words have 0 tokens, a likelihood of 0 and a null mean. Words
    that the vocabulary's documents lack count as seen once.
    """
    return score_encoded(encoded(docs, words), words, values)


def score_encoded(texts: DataFrame, words: Vocabulary, values: np.ndarray) -> DataFrame:
    """What ``score_documents`` returns, for ``encoded`` texts."""
    model = texts.sparkSession.sparkContext.broadcast((words.totals, values))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, packed_values = model.value
        net = unpacked(packed_values)
        of_place = np.log1p([totals.get(VOCABULARY + i, 0) for i in range(RARE)])
        for batch, found in pieces(batches, "ids", unpacked_ids):
            ids, sizes = np.concatenate(found), np.array([len(t) for t in found])
            scores = word_scores(net, found)
            scores[ids >= VOCABULARY] -= of_place[ids[ids >= VOCABULARY] - VOCABULARY]
            sums = np.diff(np.concatenate([[0.0], np.cumsum(scores)])[np.concatenate([[0], np.cumsum(sizes)])])
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "n_tokens": sizes, "score": sums})

    scored = saved(texts.select("row", "doc_id", "ids").mapInPandas(
        score, "row long, doc_id long, n_tokens long, score double"))
    counts = (texts.select("row", F.explode("rare").alias("word")).join(words.rare.where("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("counts")))
    return (scored.join(counts, "row", "left")
            .withColumn("log_likelihood", F.col("score") + F.coalesce("counts", F.lit(0.0)))
            .select("doc_id", "n_tokens", "log_likelihood",
                    F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
                    .alias("mean_log_likelihood")))

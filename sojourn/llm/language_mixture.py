"""Languages of a document as a mixture, by expectation-maximisation over n-grams.

Labelled text gives each language a distribution over byte n-grams. A document is
taken as a mixture: each n-gram comes from one language with that language's
share. Expectation-maximisation finds the shares for a set of languages, and the
set grows by one language as long as that improves the likelihood by more than
its penalty. The language with the largest share is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNDETERMINED = "und"
# Everything in ASCII but letters separates words.
SPACES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 2- to 4-byte sequences of the lower-cased letters of ``text``."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(SPACES).split()) + b" "
    x = np.frombuffer(data, np.uint8).astype(np.uint32)
    total = np.zeros(BUCKETS, np.int64)
    rolling = x
    for size in (2, 3, 4):
        if len(x) < size:
            break
        rolling = rolling[:-1] * np.uint32(257) + x[size - 1:]
        mixed = (rolling + np.uint32(size)) * np.uint32(2654435761)
        total += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    return total


def learn_languages(labelled: DataFrame, docs_per_language: int = 2000) -> dict[str, np.ndarray]:
    """Log-probabilities of the n-gram buckets for each ``lang`` of ``labelled`` (doc_id, text, lang).

    A hash of doc_id picks about ``docs_per_language`` documents of each language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # One row for each language, so texts are chosen before any of them is shuffled.
    chosen = (labelled.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < docs_per_language)
              .select("lang", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, t in totals.items():
            at = np.flatnonzero(t)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": t[at]})

    # At most BUCKETS rows for each language.
    rows = (chosen.mapInPandas(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    model = {}
    for lang, part in rows.groupby("lang"):
        t = np.full(BUCKETS, 0.1)
        t[part["bucket"]] += part["n"]
        model[lang] = np.log(t / t.sum())
    return model


def shares(counts: np.ndarray, logs: np.ndarray, penalty: float = 0.01,
           steps: int = 12) -> np.ndarray:
    """Share of each language (row of ``logs``) in a text with n-gram ``counts``.

    A further language must raise the log-likelihood by ``penalty`` per n-gram,
    and by the logarithm of their number.
    """
    at = np.flatnonzero(counts)
    n, p = counts[at].astype(float), logs[:, at]
    total = n.sum()
    alone = p @ n
    chosen = [int(alone.argmax())]
    best, mixture = alone.max(), np.ones(1)
    p = np.exp(p - p.max(axis=0))
    offset = (logs[:, at].max(axis=0) * n).sum()
    while len(chosen) < len(logs):
        # The candidate that explains best what the present set explains worst.
        now = mixture @ p[chosen]
        gain = np.array([-np.inf if k in chosen else n @ np.log(0.8 * now + 0.2 * p[k] + 1e-300)
                         for k in range(len(logs))])
        trial = [*chosen, int(gain.argmax())]
        q = p[trial]
        m = np.append(mixture * 0.8, 0.2)
        for _ in range(steps):
            weights = m[:, None] * q
            m = (weights / (weights.sum(axis=0) + 1e-300)) @ n / total
        reached = n @ np.log(m @ q + 1e-300) + offset
        if reached - best <= penalty * total + np.log(total + 1):
            break
        chosen, mixture, best = trial, m, reached
    out = np.zeros(len(logs))
    out[chosen] = mixture / mixture.sum()
    return out


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, score (its share) and lang_shares (language -> share).

    Null texts, and texts without a letter, are ``und`` with score 0, as is every
    text if the model has no language. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_shares")
    names = sorted(model)
    table = np.array([model[k] for k in names])
    kind = "lang_pred string, score double, lang_shares map<string,double>"

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                if text is None or not names or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, 0.0, {}))
                    continue
                found = shares(ngram_counts(text), table)
                k = int(found.argmax())
                rows.append((names[k], float(min(1.0, found[k])),
                             {names[i]: float(found[i]) for i in np.flatnonzero(found)}))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "lang_shares"])

    return (docs.withColumn("_found", F.pandas_udf(predict, kind)("text"))
            .select(*docs.columns, "_found.*"))

"""Near words against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from sojourn.llm import spelling_variants as module
from sojourn.llm.spelling_variants import count_words, letter_runs, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict:
    out, form = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
        out[w] = [form[w], None, n, len(others), counts.get(form[w])]
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w][1] = root
    return out


@pytest.mark.parametrize("slices", [128, 1])
def test_near_words_match_all_pairs(spark, monkeypatch, slices):
    monkeypatch.setattr(module, "SLICES_AT_ONCE", slices)
    monkeypatch.setattr(module, "SLICE", 64)   # several stretches of filter blocks
    draw = random.Random(2)
    words = {"".join(draw.choices("abcéÿ÷", k=draw.choice([7, 8, 9]))) for _ in range(700)}
    counts = {w: draw.choice([2, 3, 25, 400, 5000]) for w in sorted(words)}
    counts |= {"a" * 300: 2, "a" * 299: 30, "a" * 298 + "b": 2, "aaaaaaa": 7, "z" * 7: 2, "z" * 8: 30, "z" * 9: 400}
    found = spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found} == expected(counts)
    assert any(r.form and r.root != r.form for r in found)


def test_words_of_whole_texts(spark):
    texts = [None, "", "short", "Running-running RUNNINGS École ÉCOLIERS écoliers_ÉCOLIERS", "x" * 50_000, "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    counts = {r.word: r.n for r in count_words(letter_runs(docs)).collect()}
    assert counts == Counter({"running": 2, "Écoliers": 2, "x" * 50_000: 2})


def test_empty_vocabulary(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []

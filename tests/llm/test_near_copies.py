"""Groups of near copies that are too large to list their pairs."""

import random

import numpy as np

from sojourn.llm.near_duplicates import _looked_up, near_duplicates


def test_lookups_link_all_similar_sets(spark):
    draw = np.random.default_rng(3)
    sets, members, expected = [], [], {}
    for center in range(30):
        # Made-up sets: parts of one set with a few values added, from nearly whole to half of it.
        base = draw.choice(10**6, draw.integers(5, 80), replace=False)
        group = [np.union1d(base[draw.random(len(base)) > draw.random() / 2], draw.choice(50, draw.integers(0, 8)))
                 for _ in range(40)]
        ids = range(100 * center, 100 * center + len(group))
        links = [(i, j) for i, x in zip(ids, group, strict=True) for j, y in zip(ids, group, strict=True)
                 if i < j and 100 * len(np.intersect1d(x, y)) >= 75 * len(np.union1d(x, y))]
        expected |= groups(ids, links)
        sets += [(i, [int(v) for v in x]) for i, x in zip(ids, group, strict=True)]
        members += [(i, center, i, -1) for i in ids]
    pairs = _looked_up(spark.createDataFrame(members, "id long, center long, component long, main long"),
                       spark.createDataFrame(sets, "id long, shingles array<long>"), 75).distinct().collect()
    values = {i: set(x) for i, x in sets}
    links = [(a, b) for a, b in pairs if 100 * len(values[a] & values[b]) >= 75 * len(values[a] | values[b])]
    assert groups(values, links) == expected
    assert 30 < len(set(expected.values())) < len(sets)


def groups(ids, links) -> dict[int, int]:
    """The least id that each of ``ids`` is linked with over any number of ``links``."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


def test_large_group_of_near_copies_equals_brute_force(spark):
    draw = random.Random(4)
    # Made-up texts: copies of one text with between 0 and 9 words changed.
    original = [f"w{draw.randrange(5000)}" for _ in range(120)]
    texts = []
    for i in range(150):
        copy = list(original)
        for at in draw.sample(range(120), i % 10):
            copy[at] = f"x{draw.randrange(10**6)}"
        texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            component[i] = min(component[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b))
        if all(component[component[i]] == component[i] for i in range(len(sets))):
            break
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(component))
    assert len(set(component)) > 1


def test_no_table_that_grows_with_the_documents_is_broadcast(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "another text of a few words")],
                                 "doc_id long, text string")
    # With this limit any broadcast fails, as one of many documents does for lack of memory.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        rows = near_duplicates(docs).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {r["doc_id"]: r["component_id"] for r in rows} == {1: 1, 2: 1, 3: 3}

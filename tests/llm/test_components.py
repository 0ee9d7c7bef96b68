"""Connected components against a search written out in Python."""

import random

from sojourn.llm.components import components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo.extend(near[node])
    return out


def test_chains_hubs_and_random_links(spark):
    draw = random.Random(5)
    chain = list(range(1000, 1040))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False))
    links += [(999, k) for k in range(900, 950)]
    links += [(draw.randrange(300), 300 + draw.randrange(300)) for _ in range(250)]
    links += links[:20] + [(b, a) for a, b in links[:20]]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0

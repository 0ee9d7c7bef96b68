"""Approximate queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math
import os

from sojourn.plans import broods, diagnostics
from sojourn.plans.sqlbase import STUDY_CTES
from tests.compare import duckdb_rows


def test_distinct_nest_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["site"], r["year"]): (r["visits"], r["nests_estimate"])
           for r in diagnostics.approx_distinct_nests_by_site_year(spark, folder).collect()}
    exact = duckdb_rows(STUDY_CTES + """
        SELECT site, year, count(*) AS visits, count(DISTINCT entity_id) AS nests
        FROM cohort GROUP BY site, year""", folder)
    assert len(got) == len(exact)
    for r in exact.itertuples():
        visits, estimate = got[(r.site, r.year)]
        assert visits == r.visits
        assert abs(estimate - r.nests) <= 0.05 * r.nests


def test_exposure_quartiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["species"]: r for r in broods.approx_exposure_quartiles(spark, folder).collect()}
    table = duckdb_rows(STUDY_CTES + "SELECT species, exposure FROM broods", folder)
    groups = {}
    for r in table.itertuples():
        key = None if not isinstance(r.species, str) else r.species
        groups.setdefault(key, []).append(int(r.exposure))
    assert set(got) == set(groups)
    for species, values in groups.items():
        values.sort()
        n = len(values)
        row = got[species]
        assert row["broods"] == n
        slack = math.ceil(0.01 * n)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert row[name] in allowed, (species, name, row[name])

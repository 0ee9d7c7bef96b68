"""The golden visit log: expected tables worked out by hand from the preparation rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sojourn.operators.cleaning import audit_failures, audit_terminal_events, drop_fully_censored
from sojourn.plans.inputs import StudyInputs
from tests.fixtures import panel_frames, visit_frame


@pytest.fixture(scope="module")
def inputs(spark):
    treatments, climate = panel_frames(spark)
    return StudyInputs(visit_frame(spark), treatments, climate)


def flag_of(row) -> str | None:
    set_flags = [x for x in ("s", "p", "a", "w", "f", "u") if row[x] == 1]
    assert len(set_flags) <= 1
    return set_flags[0] if set_flags else None


def by_entity(df):
    out = {}
    for row in df.orderBy("entity_id", "visit_date", "visit_seq").collect():
        out.setdefault(row["entity_id"], []).append(row)
    return out


def test_cohort_drops_early_and_other_sites(inputs):
    seqs = {r["visit_seq"] for r in inputs.cohort_rows().collect()}
    assert seqs == set(range(1, 18))
    techniques = {r["entity_id"]: r["technique"] for r in inputs.cohort_rows().collect()}
    assert techniques["I-1"] == "inside"
    assert {v for k, v in techniques.items() if k != "I-1"} == {"outside"}


def test_nest_intervals(inputs):
    nest = by_entity(inputs.nest_intervals())
    expected = {
        "I-1": ([1, 2], [0, 7], "s"),   # hatching beats the recorded failure
        "N4": ([9, 10, 11], [0, 4, 0], "f"),   # the later record of the day is last
        "N5": ([12, 13], [0, 3], None),   # never resolved: censored
        "N7": ([15, 17], [0, 24], "s"),   # a blank status after chicks is a nest row
    }
    assert set(nest) == set(expected)
    for entity, (seqs, exposures, flag) in expected.items():
        rows = nest[entity]
        assert [r["visit_seq"] for r in rows] == seqs
        assert [r["exposure"] for r in rows] == exposures
        assert [flag_of(r) for r in rows[:-1]] == [None] * (len(rows) - 1)
        assert flag_of(rows[-1]) == flag


def test_chick_intervals(inputs):
    chick = by_entity(inputs.chick_intervals())
    expected = {
        "I-1": ([3, 4], [0, 28], "s"),   # unknown after 28 days: rescued
        "O-2": ([5, 6], [0, 27], "u"),   # 27 days is not over the threshold
        "O-3": ([7, 8], [0, 21], "p"),   # a known failure is never rescued
        "N6": ([14], [0], "s"),
        "N7": ([16], [0], None),   # still alive when last seen
    }
    assert set(chick) == set(expected)
    for entity, (seqs, exposures, flag) in expected.items():
        rows = chick[entity]
        assert [r["visit_seq"] for r in rows] == seqs
        assert [r["exposure"] for r in rows] == exposures
        assert flag_of(rows[-1]) == flag
    n6 = chick["N6"][0]
    covariates = ["exterior_fence", "entry_fence", "interior_fence", "lights",
                  "ppt", "tmin", "tmean", "tmax", "dew", "vpdmin", "vpdmax"]
    assert all(n6[c] == 0 for c in covariates)   # 2026 has no panel row


def test_panel_columns_follow_site_and_year(inputs):
    row = [r for r in inputs.nest_intervals().collect() if r["visit_seq"] == 1][0]
    assert (row["exterior_fence"], row["entry_fence"], row["interior_fence"], row["lights"]) == (1, 1, 0, 1)
    assert row["ppt"] == 10.0 + ((7 + 3 * 2020) % 16) / 4.0
    assert row["julian_day"] == 122 and row["year"] == 2020


def test_brood_table(inputs):
    broods = {r["entity_id"]: r for r in inputs.broods().collect()}
    assert set(broods) == {"I-1", "N6", "N7", "O-3"}
    expected = {
        "I-1": (133, 28, 4, 0.75, "Good"),
        "N6": (152, 0, 0, 1.0, "Above 1"),
        "N7": (153, 24, 2, 0.0, "Good"),
        "O-3": (153, 21, 3, 0.0, "Negative"),
    }
    for entity, values in expected.items():
        row = broods[entity]
        assert (row["julian_day"], row["exposure"], row["max_chicks"], row["proportion"],
                row["prop_flag"]) == values
    assert broods["I-1"]["first_date"] == dt.date(2020, 5, 12)
    assert broods["N6"]["year"] == 2026 and broods["N6"]["lights"] == 0


def test_blank_as_missing_shortens_broods(inputs):
    broods = {r["entity_id"]: r for r in inputs.broods(blank_as_missing=True).collect()}
    assert "N7" not in broods   # one chick row, exposure 0: under the threshold


def test_cleaning_and_audit(inputs):
    clean = drop_fully_censored(inputs.nest_intervals())
    assert {r["entity_id"] for r in clean.collect()} == {"I-1", "N4", "N7"}
    audit = {r["entity_id"]: (r["last_fate"], r["prev_fate_sum"])
             for r in audit_terminal_events(clean).collect()}
    assert audit == {"I-1": (1, 0), "N4": (1, 0), "N7": (1, 0)}
    assert audit_failures(audit_terminal_events(clean)).count() == 0
    assert drop_fully_censored(clean).count() == clean.count()


def test_audit_catches_a_misplaced_flag(inputs):
    clean = drop_fully_censored(inputs.nest_intervals())
    moved = (clean.withColumn("f", F.when(F.col("visit_seq") == 10, 1)
                              .when(F.col("visit_seq") == 11, 0).otherwise(F.col("f"))))
    failures = {r["entity_id"]: (r["last_fate"], r["prev_fate_sum"])
                for r in audit_failures(audit_terminal_events(moved)).collect()}
    assert failures == {"N4": (0, 1)}


def test_date_with_a_trailing_line_feed_is_unreadable(spark):
    from sojourn.functions.dates import visit_date_parses
    texts = spark.createDataFrame([("2020-01-01\n",), ("2020-01-01",)], "t string")
    assert [r[0] for r in texts.select(visit_date_parses(texts.t)).collect()] == [False, True]

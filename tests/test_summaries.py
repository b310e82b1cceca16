"""Summaries of parts against those of the whole."""

import math
import random
from statistics import stdev

import pytest

from flowlens.operators.summaries import describe_summaries, merge_summaries, summarize
from flowlens.plans.profiling import update_profile

SCHEMA = "a double, b int, c double"


@pytest.fixture(scope="module")
def days():
    random.seed(8)
    rows = [(random.lognormvariate(3, 4), random.randrange(50), 1e9 + random.random()) for _ in range(6000)]
    rows[10], rows[11] = (float("nan"), None, None), (None, 3, float("nan"))
    return [rows[:4000], rows[4000:4001], [], rows[4001:]]


def _check(found, rows):
    for place, name in enumerate("abc"):
        values = sorted(r[place] for r in rows if r[place] is not None and not math.isnan(r[place]))
        row, n = found[name], len(values)
        assert row["count"] == n
        if not n:
            assert row["mean"] is None and row["q50"] is None
            continue
        assert math.isclose(row["mean"], sum(values) / n, rel_tol=1e-9)
        assert (row["min"], row["max"]) == (values[0], values[-1])
        assert row["std"] is None if n == 1 else math.isclose(row["std"], stdev(values), rel_tol=1e-6)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            low, high = max(0, math.floor((p - 0.01) * n) - 1), min(n - 1, math.ceil((p + 0.01) * n))
            assert values[low] <= row[q] <= values[high]


def test_merged_parts_describe_the_whole(spark, days):
    parts = [summarize(spark.createDataFrame(rows, SCHEMA), ["a", "b", "c"]) for rows in days]
    merged = parts[0]
    for part in parts[1:]:
        merged = merge_summaries(merged, part)
    _check({r.column_name: r for r in describe_summaries(merged).collect()}, sum(days, []))
    empty = merge_summaries(parts[2], parts[2])
    _check({r.column_name: r for r in describe_summaries(empty).collect()}, [])


def test_a_profile_grows_by_the_day_and_ignores_repeats(spark, days, tmp_path):
    store = str(tmp_path / "profile")
    for day in (0, 1, 1, 3, 0):
        flows = spark.createDataFrame(days[day], SCHEMA)
        profile = update_profile(flows, ["a", "b", "c"], f"2026-03-0{day + 1}", store)
    rows = profile.collect()
    assert sorted({str(r.day) for r in rows}) == ["2026-03-01", "2026-03-02", "2026-03-04"] and len(rows) == 9
    _check({r.column_name: r for r in rows if str(r.day) == "2026-03-01"}, days[0])
    _check({r.column_name: r for r in rows if str(r.day) == "2026-03-04"}, sum(days, []))

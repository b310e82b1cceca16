"""Contact patterns against plain Python over flows made up for the test."""

import datetime
import math
import random
from collections import defaultdict
from statistics import mean, stdev

import pytest

from flowlens.operators.contacts import beacons, floods

START = datetime.datetime(2026, 3, 2, 0, 59, 50)
SCHEMA = "id long, srcip string, dstip string, stime timestamp"


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    at = lambda seconds: START + datetime.timedelta(microseconds=round(seconds * 1e6))
    found = [("bot", "c2", at(600.25 * k)) for k in range(50)] + [("same", "time", at(5))] * 12
    found += [("user", "shop", at(random.uniform(0, 90_000))) for _ in range(300)] + [("few", "shop", at(9 * k)) for k in range(9)]
    found += [(f"s{k % 60}", "victim", at(40_000 + k)) for k in range(80)] + [("s1", "victim", at(4000 * k)) for k in range(20)]
    found += [(None, "victim", at(40_001)), ("s1", None, at(7))]
    flows = [(k, *row) for k, row in enumerate(found)]
    random.shuffle(flows)
    return flows + flows[:100]


def test_beacons(spark, rows):
    pairs = defaultdict(list)
    for _, source, target, at in sorted(set(rows), key=lambda r: r[3]):
        if source and target:
            pairs[source, target].append(at)
    found = {(r.srcip, r.dstip): r for r in beacons(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {pair for pair, times in pairs.items() if len(times) >= 10}
    for pair, row in found.items():
        gaps = [(b - a).total_seconds() for a, b in zip(pairs[pair], pairs[pair][1:])]
        assert row.flows == len(gaps) + 1 and math.isclose(row.mean_gap, mean(gaps), rel_tol=1e-9)
        if pair == ("same", "time"):
            assert row.irregularity is None
        else:
            assert math.isclose(row.irregularity, stdev(gaps) / mean(gaps), rel_tol=1e-9, abs_tol=1e-12)
    assert found["bot", "c2"].irregularity == 0


def test_floods(spark, rows):
    hours, sources, flows = set(), defaultdict(set), defaultdict(set)
    for k, source, target, at in rows:
        hour = at.replace(minute=0, second=0, microsecond=0)
        hours.add(hour)
        if target:
            flows[target, hour].add(k)
            if source:
                sources[target, hour].add(source)
    every = [min(hours) + datetime.timedelta(hours=k) for k in range(int((max(hours) - min(hours)).total_seconds() // 3600) + 1)]
    expected = {}
    for target in {t for t, _ in flows}:
        counts = [len(sources[target, h]) for h in every]
        for hour, n in zip(every, counts):
            if n >= 2 and n > mean(counts) + 3 * stdev(counts):
                expected[target, hour] = (n, len(flows[target, hour]), mean(counts))
    found = {(r.dstip, r.window_start): r for r in floods(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(expected) and any(target == "victim" for target, _ in expected)
    assert all((r.sources, r.flows) == expected[key][:2] and math.isclose(r.usual_sources, expected[key][2])
               for key, r in found.items())
    one_hour = [r for r in rows if r[3] < START + datetime.timedelta(seconds=9)]
    assert floods(spark.createDataFrame(one_hour, SCHEMA)).isEmpty() and floods(spark.createDataFrame([], SCHEMA)).isEmpty()

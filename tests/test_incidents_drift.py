import datetime
import itertools
import random
from collections import Counter

import pytest

from flowlens.operators import drift
from flowlens.operators.incidents import incidents, slot_counts

START = datetime.datetime(2026, 3, 2)
FLAGGED = "id long, srcip string, dstip string, stime timestamp, predicted string"


def _expected(rows, gap):
    found = []
    by_source = itertools.groupby(sorted(set(rows), key=lambda r: (r[1] or "", r[3])), key=lambda r: r[1])
    for source, flows in by_source:
        groups = []
        for flow in flows:
            if groups and (flow[3] - groups[-1][-1][3]).total_seconds() <= gap * 60:
                groups[-1].append(flow)
            else:
                groups.append([flow])
        for g in groups:
            classes = Counter(f[4] for f in g)
            found.append((source, g[0][3], g[-1][3], len(g), len({f[2] for f in g} - {None}),
                          min(classes, key=lambda c: (-classes[c], c))))
    return sorted(found, key=str)


def test_incidents_equal_a_walk_over_each_source(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["10.0.0.1", "10.0.0.2", None]), rng.choice(["a", "b", "c", None]),
             START + datetime.timedelta(minutes=rng.randrange(0, 4000)), rng.choice(["DoS", "Worms", "Generic"]))
            for i in range(300)]
    rows += rows[:40]
    counts = slot_counts(spark.createDataFrame(rows, FLAGGED), 30)
    assert sorted(map(tuple, incidents(counts, 30).collect()), key=str) == _expected(rows, 30)


def test_a_pause_of_exactly_the_gap_joins(spark):
    times = [0, 30 * 60, 60 * 60 + 1]
    rows = [(i, "10.0.0.1", "a", START + datetime.timedelta(seconds=s), "DoS") for i, s in enumerate(times)]
    found = incidents(slot_counts(spark.createDataFrame(rows, FLAGGED), 30), 30).collect()
    assert sorted(r.flows for r in found) == [1, 2]


def test_no_flagged_flows_give_no_incidents(spark):
    assert incidents(slot_counts(spark.createDataFrame([], FLAGGED), 30), 30).collect() == []


def _report(spark, old, new, folder):
    schema = "proto string, dur double, spkts int"
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    drift.in_ranges(drift.value_counts(old, new, ["dur", "spkts"], "double")).write.parquet(folder)
    numbers, texts = spark.read.parquet(folder), drift.value_counts(old, new, ["proto"], "string")
    found = {r.column_name: r.drift for r in drift.number_drift(numbers).unionByName(drift.text_drift(texts)).collect()}
    gone = {r.column_name: (r.old_missing, r.new_missing) for r in drift.totals(numbers).collect()}
    return found, gone


def test_drift_equals_brute_force(spark, tmp_path):
    rng = random.Random(5)

    def table(n, shift):
        return [(rng.choice(["tcp", "udp", "arp"][shift:]), rng.choice([None, float("nan"), rng.gauss(shift, 1)]),
                 rng.randrange(5 + shift)) for _ in range(n)]

    old, new = table(200, 0), table(300, 1)
    found, gone = _report(spark, old, new, str(tmp_path / "there"))
    for at, name in ((1, "dur"), (2, "spkts")):
        a, b = [[r[at] for r in t if r[at] is not None and r[at] == r[at]] for t in (old, new)]
        gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
        assert found[name] == pytest.approx(gap)
        assert gone[name] == pytest.approx((1 - len(a) / len(old), 1 - len(b) / len(new)))
    shares = [Counter(r[0] for r in t) for t in (old, new)]
    assert found["proto"] == pytest.approx(sum(abs(shares[0][k] / 200 - shares[1][k] / 300) for k in ("tcp", "udp", "arp")) / 2)
    assert _report(spark, new, old, str(tmp_path / "back"))[0] == pytest.approx(found)


def test_equal_tables_have_no_drift_and_missing_columns_none(spark, tmp_path):
    rows = [("tcp", None, 1), ("udp", None, 2)]
    found, gone = _report(spark, rows, rows, str(tmp_path / "same"))
    assert found["spkts"] == found["proto"] == 0 and found.get("dur") is None
    assert gone["dur"] == (1, 1)

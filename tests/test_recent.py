import random

import pytest

from flowlens.operators.recent import recent_counts

SCHEMA = "id long, at timestamp, host string, service string"


def test_counts_run_through_all_blocks(spark):
    """Flows made up for the test: one host holds most of them, times tie, some
    rows are stored twice and some values are missing."""
    from datetime import datetime, timedelta
    rng = random.Random(4)
    rows = [(k, datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(300)) if k % 50 else None,
             rng.choice(["busy", "busy", "busy", "a", None]), rng.choice(["dns", "DNS", None])) for k in range(900)]
    df = spark.createDataFrame(rows + rows[100:160], SCHEMA).repartition(6)
    found = {r.id: (r.both, r.host) for r in
             recent_counts(df, "id", "at", {"both": ["service", "host"], "host": ["host"]}, last=20, block=64).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or datetime.min, r[0]))
    expected = {}
    for n, row in enumerate(ordered):
        near = ordered[max(0, n - 19):n + 1]
        expected[row[0]] = (sum(r[2:] == row[2:] for r in near), sum(r[2] == row[2] for r in near))
    assert found == expected


def test_no_flows_and_too_small_blocks(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert recent_counts(nothing, "id", "at", {"host": ["host"]}).isEmpty()
    with pytest.raises(ValueError):
        recent_counts(nothing, "id", "at", {"host": ["host"]}, last=10, block=9)

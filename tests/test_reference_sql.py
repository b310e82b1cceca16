"""Each job that has reference SQL gives the same rows as DuckDB running it
over the same tables, at the smallest scale."""

import datetime
import math
import os

import duckdb
import pytest

from flowlens.plans import cleaning, export, profiling, reference_sql, scoring, streams, topic, training

MODULES = [cleaning, profiling, training, scoring, export, topic, streams]
TABLES = ["train_flows", "test_flows", "export_lines", "topic_records", "feature_catalog"]
SLOW = {"clean_training_flows", "profile_training_flows"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if hasattr(v, "as_tuple"):
        return norm(float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def con(small):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, small, con, name):
    df = job(name)(spark, small)
    cols = df.columns
    cursor = con.execute(reference_sql()[name])
    names = [d[0] for d in cursor.description]
    assert all(c in names for c in cols), f"reference lacks {set(cols) - set(names)}"
    order = [names.index(c) for c in cols]
    theirs = rows([tuple(r[i] for i in order) for r in cursor.fetchall()])
    mine = rows([tuple(r) for r in df.collect()])
    assert len(mine) == len(theirs)
    for a, b in zip(mine, theirs):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
            else:
                assert x == y

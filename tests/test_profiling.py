import random

import numpy as np

from flowlens.operators import profiling as P
from flowlens.plans.profiling import profile


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    r = P.describe(df, ["x"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert r["count"] == 4 and r["min"] == 1.0 and r["max"] == 4.0


def test_describe_column_without_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    r = P.describe(df, ["x"]).first()
    assert r["count"] == 0 and r.mean is None and r.q50 is None


def test_exact_order_statistics_match_sorting(spark):
    rnd = random.Random(7)
    values = ([rnd.gauss(0, 1) for _ in range(3000)] + [5.0] * 2000
              + [rnd.choice([1e9, -1e9]) for _ in range(20)] + [float(i) for i in range(500)])
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    ordered = sorted(values)
    ranks = [0, 1, 17, 2500, 2999, 3000, 4999, 5519]
    got = P.exact_order_statistics(df, {"x": ranks}, {"x": (ordered[0], ordered[-1], len(values))},
                                   bins=16)
    assert {r: got[("x", r)] for r in ranks} == {r: ordered[r] for r in ranks}


def test_describe_matches_numpy(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(999)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    r = P.describe(df, ["x"]).first()
    q = np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75])
    assert np.allclose([r.q25, r.q50, r.q75], q)
    assert np.isclose(r.std, np.std(values, ddof=1))


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,), (float("nan"),)], "x double")
    rows = P.histograms(df, ["x"], bins=20).orderBy("bin").collect()
    assert len(rows) == 20
    assert rows[0]["count"] == 1 and rows[19]["count"] == 1
    assert sum(r["count"] for r in rows) == 2
    assert rows[0].lower == 0.0 and rows[19].upper == 10.0


def test_histogram_of_constant_column_spans_half_unit(spark):
    df = spark.createDataFrame([(3,), (3,)], "x int")
    rows = P.histograms(df, ["x"]).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5
    assert sum(r["count"] for r in rows) == 2


def test_missing_counts_never_tests_text_for_nan(spark):
    df = spark.createDataFrame([("NaN", float("nan"), None), ("", 1.0, 2)], "s string, d double, i int")
    out = {r.column_name: r.missing for r in P.missing_counts(df).collect()}
    assert out == {"s": 0, "d": 1, "i": 1}


def test_category_cardinality_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    r = P.category_cardinality(df, ["s"]).first()
    assert (r.distinct_values, r.null_rows, r.top_value, r.top_rows) == (3, 1, "a", 2)


def test_approx_cardinality_is_close(spark):
    df = spark.createDataFrame([(f"10.0.{i // 256}.{i % 256}",) for i in range(5000)], "ip string")
    r = P.approx_cardinality(df, ["ip"], "t").first()
    assert abs(r.approx_distinct - 5000) <= 250


def test_quartiles_of_large_negative_and_tied_values(spark):
    values = [-1e300, -5e9, -5e9, -4e9, -1.0, 0.0, 1e-300, 2.0, 3e15, 3e15 + 1, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    found = P.exact_order_statistics(df, {"x": list(range(len(values)))}, {"x": (min(values), max(values), len(values))}, bins=4)
    assert [found[("x", i)] for i in range(len(values))] == sorted(values)


def test_histogram_counts_agree_with_the_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(45)], "x double")
    rows = P.histograms(df, ["x"]).orderBy("bin").collect()
    for r in rows:
        assert r["count"] == sum(r.lower <= v < r.upper or (r.bin == 20 and v == 44) for v in range(45))


def test_order_statistics_beside_infinite_values_take_few_passes(spark, monkeypatch):
    values = [float("-inf")] + [float(i) for i in range(300)] + [float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    passes, count = [], P._bracket_histograms
    monkeypatch.setattr(P, "_bracket_histograms", lambda *a: passes.append(1) or count(*a))
    found = P.exact_order_statistics(df, {"x": [0, 75, 150, 301]}, {"x": (values[0], values[-1], len(values))})
    assert [found["x", r] for r in (0, 75, 150, 301)] == [values[r] for r in (0, 75, 150, 301)]
    assert len(passes) <= 5


def test_preview_sorts_no_row_beyond_the_last_one_shown(spark):
    rows = spark.range(1000).selectExpr("nullif(id, 7) as id", "1 div greatest(10 - id, 0) as v")  # fails from id 10 on
    assert [r.id for r in P.preview(rows, "id", 5).collect()] == [None, 0, 1, 2, 3]
    few = spark.createDataFrame([(None,), (2,), (2,), (None,)], "id int")
    assert [r.id for r in P.preview(few, "id", 5).collect()] == [None, None, 2, 2]
    assert [r.id for r in P.preview(few, "id", 1).collect()] == [None]


def test_a_profile_stores_the_columns_once(spark, tmp_path, monkeypatch):
    df = spark.range(50).selectExpr("id", "id * 0.5D as x", "'a' as name")
    stored, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda self, *level: stored.append(self.columns) or persist(self, *level))
    found = {r.column_name: r.q50 for r in profile(df, str(tmp_path)).collect()}
    assert found == {"id": 24.5, "x": 12.25}
    assert stored == [["id", "x"]]


def test_known_column_stats_serve_histograms_and_summaries(spark):
    names = [f"c{i}" for i in range(6)]
    df = spark.createDataFrame([(1.0, 2.0, None, float("nan"), 5.0, 6.0), (3.0, 2.0, None, 4.0, 7.0, 1.0)],
                               ", ".join(f"{n} double" for n in names))
    stats = P.column_stats(df, names)
    assert (stats["c0"]["mean"], stats["c3"]["count"], stats["c2"]["max"], stats["c5"]["min"]) == (2.0, 1, None, 1.0)
    assert P.histograms(df, names, stats=stats).collect() == P.histograms(df, names).collect()
    assert P.describe(df, names, stats=stats).collect() == P.describe(df, names).collect()


def test_column_stats_read_the_table_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    names = ["a.b", "it's", *[f"c{i}" for i in range(8)]]
    rows = spark.range(40, numPartitions=4).mapInArrow(counted, "id long")
    df = rows.selectExpr("if(id < 30, id, null) as `a.b`", "-0.5D * id as `it's`", *[f"id as c{i}" for i in range(8)])
    stats = P.column_stats(df, names)
    assert seen.value == 40 and list(stats) == names
    assert stats["a.b"] == {"count": 30, "mean": 14.5, "std": 77.5 ** 0.5, "min": 0.0, "max": 29.0}
    assert (stats["it's"]["min"], stats["c7"]["max"]) == (-19.5, 39.0)
    assert P.column_stats(df.limit(0), names)["c1"] == {"count": 0, "mean": None, "std": None, "min": None, "max": None}
    assert P.column_stats(df, []) == {}

import math

from pyspark.sql import functions as F

from flowlens.operators import cleaning as C


def test_impute_mean_truncates_integers_and_skips_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, None), (2, 3.0)],
                               "i int, d double")
    out = C.impute_mean(df, ["i", "d"]).collect()
    assert [r.i for r in out] == [1, 2, 1, 2]
    assert [r.d for r in out] == [1.0, 2.0, 2.0, 3.0]


def test_impute_mean_leaves_all_missing_column(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "d double, k int")
    out = C.impute_mean(df, ["d"]).collect()
    assert [r.d for r in out] == [None, None]


def test_drop_duplicates_matches_nan_and_signed_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (None,)],
                               "x double")
    assert C.drop_duplicate_rows(df).count() == 3


def test_only_rows_that_may_be_repeated_are_shuffled(spark, scratch):
    rows = [(i, float(i), None) for i in range(50)] + [(7, 7.0, None)] * 3
    rows += [(-1, 0.0, "a"), (-1, -0.0, "a"), (-2, float("nan"), "b"), (-2, float("nan"), "b"), (-3, None, "c"), (-3, None, "d")]
    df = spark.createDataFrame(rows, "k int, x double, t string")
    C.repeated_digests(df).write.parquet(f"{scratch}/repeated")
    repeated = spark.read.parquet(f"{scratch}/repeated")
    assert repeated.count() == 3
    found = C.drop_duplicate_rows(df, repeated)
    assert sorted((r.k, r.t or "") for r in found.collect()) == sorted(
        [(i, "") for i in range(50)] + [(-1, "a"), (-2, "b"), (-3, "c"), (-3, "d")])


def _pairs(spark):
    rows = [(1000, 1000), (1, 50)] + [(0, 0)] * 9 + [(1, 1)] * 9
    return spark.createDataFrame(rows, "a int, b int")


def test_sequential_outliers_depend_on_order(spark):
    df = _pairs(spark)
    ab, _ = C.filter_outliers_sequential(df, ["a", "b"])
    ba, _ = C.filter_outliers_sequential(df, ["b", "a"])
    assert ab.count() == 18
    assert ba.count() == 19
    assert C.filter_outliers_joint(df, ["a", "b"]).count() == 19


def test_outlier_bounds_are_strict(spark):
    df = spark.createDataFrame([(-3.0,), (3.0,)] + [(0.0,)] * 17, "x double")
    kept, steps = C.filter_outliers_sequential(df, ["x"], report=True)
    assert kept.count() == 17
    assert math.isclose(steps[0].sd, 1.0)
    assert steps[0].rows_out == 17


def test_constant_and_single_row_columns_are_skipped(spark):
    df = spark.createDataFrame([(5, 1.0), (5, 2.0), (5, None)], "c int, d double")
    kept, steps = C.filter_outliers_sequential(df, ["c"])
    assert kept.count() == 3 and steps[0].skipped
    one = spark.createDataFrame([(7,)], "x int")
    kept, steps = C.filter_outliers_sequential(one, ["x"])
    assert kept.count() == 1 and steps[0].skipped


def test_outliers_drop_rows_missing_the_value(spark):
    df = spark.createDataFrame([(float(i),) for i in range(20)] + [(None,), (float("nan"),)],
                               "x double")
    kept, _ = C.filter_outliers_sequential(df, ["x"])
    assert kept.count() == 20


def test_integer_bounds_push_down_as_literals(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(i,) for i in range(100)] + [(10_000,)], "x int").write.parquet(path)
    df = spark.read.parquet(path)
    kept, steps = C.filter_outliers_sequential(df, ["x"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(x" in plan
    assert kept.count() == 100


def test_frequency_index_orders_by_count_then_code_points(spark):
    df = spark.createDataFrame([("b",), ("a",), ("Z",), ("c",), ("c",), (None,)], "v string")
    rows = {r.value: r.category_index for r in C.frequency_index(df, ["v"]).collect()}
    assert rows == {"c": 0.0, "Z": 1.0, "a": 2.0, "b": 3.0, None: 4.0}
    indexed = C.add_frequency_indexes(df, ["v"]).collect()
    assert [r.v_index for r in indexed] == [3.0, 2.0, 1.0, 0.0, 0.0, 4.0]


def test_rows_are_not_shuffled_to_meet_few_ranks(spark):
    rows = [("x", "b"), ("x", None), (None, "b"), ("x", "b"), ("", "a")]
    indexed = C.add_frequency_indexes(spark.createDataFrame(rows, "v string, w string"), ["v", "w"])
    assert [tuple(r) for r in indexed.collect()] == [
        ("x", "b", 0.0, 0.0), ("x", None, 0.0, 2.0), (None, "b", 2.0, 0.0), ("x", "b", 0.0, 0.0), ("", "a", 1.0, 1.0)]
    plan = indexed._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert C.add_frequency_indexes(spark.createDataFrame([], "v string"), ["v"]).isEmpty()


def test_normalize_strings_is_idempotent(spark):
    # Untidy service names made up for the test.
    df = spark.createDataFrame([(" DNS ",), ("Http \r\n",), ("\tftp",), ("SSH",), ("a b",), ("  ",),
                                (None,)], "s string")
    once = C.normalize_strings(df, ["s"])
    twice = C.normalize_strings(once, ["s"])
    values = [r.s for r in once.collect()]
    assert values == ["dns", "http", "ftp", "ssh", "a b", "", None]
    assert values == [r.s for r in twice.collect()]


def test_duplicate_groups_count_ids(spark):
    rows = [(1, "x", 1.0), (1, "x", 1.0), (2, "x", 1.0), (3, "y", float("nan")),
            (4, "y", float("nan")), (5, "z", 2.0)]
    df = spark.createDataFrame(rows, "id long, s string, v double")
    out = {r.first_id: (r.row_count, r.id_count) for r in C.duplicate_groups(df, "id").collect()}
    assert out == {1: (3, 2), 3: (2, 2)}

import random

from pyspark.sql import functions as F

from flowlens.functions.ranking import number_rows
from flowlens.operators.cleaning import add_frequency_indexes
from flowlens.operators.features import Vocabulary, vocabulary_table
from flowlens.session import checkpoint_root, list_children


def test_numbers_follow_the_order_of_each_group(spark):
    random.seed(5)
    rows = [(g, v) for g, n in [("hot", 4000), ("b", 3), (None, 40), ("", 1)] for v in random.sample(range(10_000), n)]
    numbered = number_rows(spark.createDataFrame(rows, "g string, v int"), "g", [F.desc("v")]).collect()
    expected = {(g, v): 1 + sum(1 for h, w in rows if h == g and w > v) for g, v in rows if g != "hot"}
    hot = sorted((v for g, v in rows if g == "hot"), reverse=True)
    expected |= {("hot", v): k for k, v in enumerate(hot, start=1)}
    assert {(r.g, r.v): r.row_number for r in numbered} == expected and len(numbered) == len(rows)
    assert number_rows(spark.createDataFrame([], "g string, v int"), "g", [F.asc("v")]).isEmpty()


def test_one_column_is_ranked_by_many_tasks(spark):
    """A column whose values are nearly all different."""
    df = spark.range(60_000).select(F.concat(F.lit("v"), F.col("id")).alias("c")).unionByName(
        spark.createDataFrame([("v7",), ("v7",), ("v9",), (None,)], "c string"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        number_rows(df.groupBy("c").count().withColumn("g", F.lit(1)), "g",
                    [F.col("c").isNull().asc(), F.desc("count"), F.asc("c")])
        ranges = f"{checkpoint_root(spark)}/flowlens/ranges"
        written = spark.read.parquet(f"{ranges}/{list_children(spark, ranges)[-1]}")
        shares = written.groupBy("_range").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(shares) > 4 and max(r["count"] for r in shares) < 30_000
    found = {r.c: r.c_index for r in add_frequency_indexes(df, ["c"]).where("c in ('v7', 'v9', 'v0') or c is null").collect()}
    assert found == {"v7": 0.0, "v9": 1.0, "v0": 2.0, None: 60_000.0}


def test_vocabulary_table_equals_the_fitted_vocabulary(spark):
    df = spark.createDataFrame([("tcp", "b"), ("a/n", None), ("Tcp", "-"), ("tcp", "b"), ("é", "B")], "p string, s string")
    table = [tuple(r) for r in vocabulary_table(df, ["s", "p"]).orderBy("position").collect()]
    assert table == Vocabulary.fit(df, ["s", "p"]).entries()
    assert [r[0] for r in table] == list(range(1, 9))

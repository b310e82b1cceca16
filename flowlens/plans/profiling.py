"""Profiling jobs over the flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import numeric_columns, string_columns
from flowlens.operators import drift
from flowlens.operators.contacts import beacons, floods
from flowlens.operators import profiling as ops
from flowlens.operators.metrics import best_possible_accuracy as accuracy_ceiling
from flowlens.operators.summaries import describe_summaries, merge_summaries, summarize
from flowlens.plans.cleaning import clean
from flowlens.plans.common import measurements, tables, write_table
from flowlens.schema import CATEGORICAL, KEY, LABEL
from flowlens.session import list_children, path_exists
from flowlens.tables import FlowTables


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in float columns) per training column."""
    return ops.missing_counts(tables(spark, data_dir).train_flows())


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of each measurement's values."""
    df = tables(spark, data_dir).train_flows()
    return ops.column_moments(df, measurements(df))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles per numeric training column."""
    df = tables(spark, data_dir).train_flows()
    return ops.describe(df, numeric_columns(df.schema))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles, one pass."""
    df = tables(spark, data_dir).train_flows()
    return ops.describe(df, numeric_columns(df.schema), exact=False)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histograms of the training measurements."""
    df = tables(spark, data_dir).train_flows()
    return ops.histograms(df, measurements(df))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column names of each flow and message table."""
    t = tables(spark, data_dir)
    names = ["train_flows", "test_flows", "export_lines", "topic_records", "feature_catalog"]
    return ops.table_shape(spark, {n: t.read(n) for n in names})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five training flows with the smallest ids."""
    return ops.preview(tables(spark, data_dir).train_flows(), KEY, 5)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each attack class in the training and test flows."""
    t = tables(spark, data_dir)
    return ops.value_distribution(t.train_flows(), LABEL, "train_flows").unionByName(
        ops.value_distribution(t.test_flows(), LABEL, "test_flows"))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, nulls and the commonest value per text column."""
    df = tables(spark, data_dir).train_flows()
    return ops.category_cardinality(df, string_columns(df.schema))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per text column of both flow tables."""
    t = tables(spark, data_dir)
    parts = []
    for name in ("train_flows", "test_flows"):
        df = t.read(name)
        parts.append(ops.approx_cardinality(df, string_columns(df.schema), name))
    return parts[0].unionByName(parts[1])


def best_possible_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy ceiling of any classifier that sees only proto, service and
    state."""
    df = tables(spark, data_dir).train_flows()
    return accuracy_ceiling(df, list(CATEGORICAL), LABEL)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of the flows to be scored that training never saw.

    Both sides are reduced to distinct values before the anti join, so the
    join works on vocabularies, not on flows.
    """
    t = tables(spark, data_dir)
    cols = list(CATEGORICAL)
    test = t.test_flows().select(*cols).unpivot([], cols, "column_name", "category")
    train = t.train_flows().select(*cols).unpivot([], cols, "column_name", "category")
    test_counts = (test.where(F.col("category").isNotNull())
                   .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("test_rows")))
    seen = train.where(F.col("category").isNotNull()).select("column_name", "category").distinct()
    total = t.test_flows().count()
    return (test_counts.join(seen, ["column_name", "category"], "left_anti")
            .select("column_name", "category", "test_rows",
                    (F.col("test_rows") / F.lit(total)).alias("share")))


def profile(df: DataFrame, run_folder: str) -> DataFrame:
    """Summary statistics of a cleaned table, with a five-row preview and
    20-bin histograms of every numeric column written beside it."""
    cols = numeric_columns(df.schema)
    write_table(ops.preview(df, KEY, 5), f"{run_folder}/preview")
    with ops.stored_columns(df, cols) as narrow:
        stats = ops.column_stats(narrow, cols)
        write_table(ops.histograms(narrow, cols, stats=stats), f"{run_folder}/histograms")
        return write_table(ops.describe(narrow, cols, stats=stats), f"{run_folder}/describe")


def profile_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the cleaned training flows, numeric columns in
    schema order; preview and histograms as side outputs."""
    t: FlowTables = tables(spark, data_dir)
    run = t.workspace.fresh("runs", "profile")
    cleaned = clean(t, run)
    return profile(cleaned, run)


def traffic_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares and drift of every category and measurement between the
    training flows and the flows to be scored."""
    t = tables(spark, data_dir)
    old, new = t.train_flows(), t.test_flows()
    run = t.workspace.fresh("runs", "drift")
    texts = write_table(drift.value_counts(old, new, list(CATEGORICAL), "string"), f"{run}/texts")
    numbers = write_table(drift.in_ranges(drift.value_counts(old, new, measurements(old), "double")), f"{run}/numbers")
    found = drift.text_drift(texts).unionByName(drift.number_drift(numbers))
    return drift.totals(texts).unionByName(drift.totals(numbers)).join(found, "column_name", "left").select(
        "column_name", F.col("old_missing").alias("train_missing"), F.col("new_missing").alias("test_missing"), "drift")


def update_profile(flows: DataFrame, columns: list[str], day: str, store: str) -> DataFrame:
    """Add one day's ``flows`` to the traffic profile kept in ``store``.

    Only these flows are read; earlier days are known by their summary. A day that
    is in the profile already is left as it is. Days are added in order. Returns the
    profile as it stood after every day.
    """
    spark = flows.sparkSession
    known = [name.removeprefix("day=") for name in list_children(spark, store)
             if path_exists(spark, f"{store}/{name}/_SUCCESS")]
    if day not in known:
        summary = summarize(flows, columns)
        earlier = max((d for d in known if d < day), default=None)
        if earlier is not None:
            summary = merge_summaries(spark.read.parquet(f"{store}/day={earlier}"), summary)
        summary.coalesce(1).write.mode("overwrite").parquet(f"{store}/day={day}")
    profiles = describe_summaries(spark.read.parquet(store))
    return profiles.withColumn("day", F.col("day").cast("date")).select("day", *[c for c in profiles.columns if c != "day"])


def find_beacons(spark: SparkSession, data_dir: str, min_flows: int = 10) -> DataFrame:
    """Pairs of hosts in contact at regular intervals, as in a botnet."""
    return beacons(tables(spark, data_dir).train_flows(), min_flows)


def flood_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers and hours with far more sources than usual."""
    return floods(tables(spark, data_dir).test_flows())

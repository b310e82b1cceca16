"""Cleaning jobs over the labelled training flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.columns import col, is_numeric
from flowlens.operators import cleaning as ops
from flowlens.operators.profiling import missing_counts as missing_count_table
from flowlens.plans.common import measurements, tables, write_table
from flowlens.schema import CATEGORICAL, KEY
from flowlens.sources.flows import read_flows, require_flow_schema, schema_report
from flowlens.tables import FlowTables
from flowlens.functions.frames import small_frame


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the training flows in schema order, with their
    1-based position, SQL type and whether cleaning treats them as
    measurements. Read from the schema alone."""
    df = tables(spark, data_dir).train_flows()
    meas = set(measurements(df))
    rows = [(i, f.name, f.dataType.simpleString(), f.name in meas)
            for i, f in enumerate(df.schema.fields, start=1) if is_numeric(f.dataType)]
    return small_frame(spark, 
        rows, "position int, column_name string, data_type string, measurement boolean")


def scan_train_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training flows as stored, without the stale ``proto_index``."""
    return read_flows(spark, tables(spark, data_dir).path("train_flows"))


def validate_flow_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against found columns and types of both flow tables; stops with
    a message that lists what is missing or of another type."""
    t = tables(spark, data_dir)
    found = {"train_flows": t.train_flows(), "test_flows": t.test_flows()}
    require_flow_schema(found)
    return schema_report(found)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key and every measurement with missing values filled by the
    column mean (integer columns truncated)."""
    df = tables(spark, data_dir).train_flows()
    meas = measurements(df)
    return ops.impute_mean(df, meas).select(col(KEY), *[col(c) for c in meas])


def drop_duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training flows with exact repeats removed."""
    return ops.drop_duplicate_rows(tables(spark, data_dir).train_flows())


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of training rows equal in every column but the id."""
    return ops.duplicate_groups(tables(spark, data_dir).train_flows(), KEY)


def filter_outliers_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that survive the column-by-column three-sigma filter."""
    df = tables(spark, data_dir).train_flows()
    kept, _ = ops.filter_outliers_sequential(df, measurements(df))
    return kept


def filter_outliers_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows inside three sigmas of every measurement at once."""
    df = tables(spark, data_dir).train_flows()
    return ops.filter_outliers_joint(df, measurements(df))


def outlier_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and row counts of each step of the sequential filter."""
    df = tables(spark, data_dir).train_flows()
    _, steps = ops.filter_outliers_sequential(df, measurements(df), report=True)
    rows = [(s.column_name, s.position, s.rows_in, s.mean, s.sd, s.skipped, s.lower, s.upper,
             s.rows_out) for s in steps]
    return small_frame(spark, 
        rows, "column_name string, position int, rows_in bigint, mean double, sd double, "
              "skipped boolean, lower double, upper double, rows_out bigint")


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flow ids with their service text tidied."""
    df = tables(spark, data_dir).train_flows()
    return ops.normalize_strings(df.select(KEY, "service"), ["service"])


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of every proto, service and state value."""
    df = tables(spark, data_dir).train_flows()
    return ops.frequency_index(df, list(CATEGORICAL))


def clean(t: FlowTables, run_folder: str) -> DataFrame:
    """Clean the training flows and write the result under ``run_folder``.

    Steps, in order: drop the stale index; count missing values (side
    output); fill missing measurements with means over all rows; remove
    repeated rows; filter three-sigma outliers column by column; add
    frequency indexes of proto, service and state over the final rows.
    Only rows that share a digest with another one are shuffled to find the
    repeated ones. The de-duplicated table is written once, so the per-column
    outlier passes re-read a narrow Parquet projection.
    """
    df = read_flows(t.spark, t.path("train_flows"))
    require_flow_schema({"train_flows": df})
    meas = measurements(df)
    write_table(missing_count_table(df), f"{run_folder}/missing_counts")
    filled = ops.impute_mean(df, meas)
    repeated = write_table(ops.repeated_digests(filled), f"{run_folder}/repeated_digests")
    unique = write_table(ops.drop_duplicate_rows(filled, repeated), f"{run_folder}/deduplicated")
    kept, _ = ops.filter_outliers_sequential(unique, meas)
    indexed = ops.add_frequency_indexes(kept, list(CATEGORICAL))
    return write_table(indexed, f"{run_folder}/cleaned")


def clean_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training flows (see ``clean``)."""
    t = tables(spark, data_dir)
    return clean(t, t.workspace.fresh("runs", "clean"))

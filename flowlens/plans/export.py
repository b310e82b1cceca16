"""Jobs over the CSV export and the encoded flow messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import col
from flowlens.operators.messages import encode_rows, indicator_message, message_numeric_columns
from flowlens.plans.common import catalog_vocabulary, tables, write_table
from flowlens.schema import BINARY_LABEL, EXPORT_COLUMNS, FLOW_COLUMNS, KEY
from flowlens.sources.csv_export import file_report, header_table, parse_lines, parsed_rows, rejected_lines
from flowlens.sources.topic import TopicSink
from flowlens.streaming.publish import line_messages
from flowlens.tables import FlowTables


def parsed_lines(t: FlowTables) -> DataFrame:
    """The export's lines, parsed. The headers are written first: their size is
    then known, and where they are few the lines stay where they are."""
    lines = t.export_lines()
    return parse_lines(lines, headers=write_table(header_table(lines), t.workspace.fresh("tables", "export_headers")))


def parse_export(t: FlowTables, run_folder: str) -> DataFrame:
    """Parse the export's lines once and keep the result as a written table,
    so the rows and the quarantine come from one parse."""
    return write_table(parsed_lines(t), f"{run_folder}/parsed_lines")


def scan_csv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow rows of the export's part files, each by its own header."""
    return parsed_rows(parsed_lines(tables(spark, data_dir)))


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: data or not, header, and good, bad and empty lines."""
    return file_report(parsed_lines(tables(spark, data_dir)))


def quarantine_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be read as flows, with the reason; written
    to a quarantine table."""
    t = tables(spark, data_dir)
    rejected = rejected_lines(parsed_lines(t))
    return write_table(rejected, t.workspace.fresh("tables", "export_quarantine"))


def union_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test flows and parsed export rows in one table, columns matched by
    name; ``source`` names where each row came from."""
    t = tables(spark, data_dir)
    test = t.test_flows()
    parquet_rows = test.select(F.lit("test_flows").alias("source"), *test.columns)
    csv = parsed_rows(parsed_lines(t))
    csv_rows = csv.select(F.col("file_name").alias("source"),
                          *[col(c).cast(test.schema[c].dataType).alias(c)
                            for c in EXPORT_COLUMNS if c in test.columns])
    return parquet_rows.unionByName(csv_rows, allowMissingColumns=True).select(
        "source", *[name for name, _ in FLOW_COLUMNS])


def encode_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test flow as one flat JSON message holding all its columns."""
    df = tables(spark, data_dir).test_flows()
    return df.select(KEY, encode_rows(df).alias("value"))


def publish(t: FlowTables, messages: DataFrame, name: str) -> DataFrame:
    """Publish the messages unkeyed to the feature topic and return them as
    ``(id, value)``, read from the topic's records."""
    records = TopicSink(folder=t.workspace.fresh("topics", name)).publish(messages, keep=(KEY,))
    return records.select(KEY, F.col("value").cast("string").alias("value"))


def encode_publish_test_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encoded message per test flow, published to the topic."""
    t = tables(spark, data_dir)
    df = t.test_flows()
    numeric = message_numeric_columns(df, (KEY, BINARY_LABEL))
    messages = indicator_message(df, catalog_vocabulary(t), KEY, numeric)
    return publish(t, messages, "published_test_flows")


def encode_publish_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encoded message per parsed export row, published to the
    topic; unparseable lines go to quarantine. Each message carries the
    numeric columns its file's header names."""
    t = tables(spark, data_dir)
    run = t.workspace.fresh("runs", "publish_export")
    parsed = parse_export(t, run)
    write_table(rejected_lines(parsed), f"{run}/quarantine")
    return publish(t, export_messages(t, parsed), "published_export")


def export_messages(t: FlowTables, parsed: DataFrame) -> DataFrame:
    """``(id, value)`` messages for the parsed data lines of an export."""
    return line_messages(parsed, catalog_vocabulary(t))

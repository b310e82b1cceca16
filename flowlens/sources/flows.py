"""Reading flow tables and checking their layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schema import FLOW_COLUMNS, OPTIONAL_COLUMNS, STALE_COLUMNS
from flowlens.functions.frames import small_frame


def read_flows(spark: SparkSession, path: str, drop_stale: bool = True) -> DataFrame:
    """A Parquet flow table with its stored schema; the stale ``proto_index``
    column is dropped when present."""
    df = spark.read.parquet(path)
    return df.drop(*STALE_COLUMNS) if drop_stale else df


def schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, expected_type, found_type, status)``.

    Status is ``ok`` (types equal), ``missing`` (absent), ``wrong_type``,
    ``optional`` (an optional column present) or ``extra`` (not expected).
    Built from the schemas alone; no data is read.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for table, df in tables.items():
        found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for name, expected in FLOW_COLUMNS:
            got = found.get(name)
            status = "missing" if got is None else ("ok" if got == expected else "wrong_type")
            rows.append((table, name, expected, got, status))
        for name, got in found.items():
            if any(name == n for n, _ in FLOW_COLUMNS):
                continue
            if name in OPTIONAL_COLUMNS:
                rows.append((table, name, None, got, "optional"))
            else:
                rows.append((table, name, None, got, "extra"))
    return small_frame(spark, 
        rows, "table_name string, column_name string, expected_type string, "
              "found_type string, status string")


def require_flow_schema(tables: dict[str, DataFrame]) -> None:
    """Stop with a clear message when a flow table lacks a column or holds
    one with another type."""
    problems = [r for r in schema_report(tables).where(
        F.col("status").isin("missing", "wrong_type")).collect()]
    if problems:
        detail = "; ".join(f"{r.table_name}.{r.column_name}: {r.status} "
                           f"(expected {r.expected_type}, found {r.found_type})" for r in problems)
        raise ValueError(f"flow tables do not match the expected layout: {detail}")

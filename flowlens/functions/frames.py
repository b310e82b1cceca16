"""Small DataFrames built from values known on the driver.

Reports such as one row per column travel inside the plan as one JSON text, so
no Python worker is started to ship a handful of rows to the executors.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, _parse_datatype_string


def small_frame(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A DataFrame of ``rows`` of numbers, texts, booleans and nulls."""
    struct = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    text = json.dumps([dict(zip(struct.fieldNames(), row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), ArrayType(struct))))

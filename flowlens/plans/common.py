"""Pieces shared by the jobs: table access, the measurement columns, the
catalog vocabulary and the saved detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.columns import column_span
from flowlens.operators.features import Vocabulary
from flowlens.schema import CATEGORICAL, MEASUREMENT_FIRST, MEASUREMENT_LAST
from flowlens.session import fingerprint
from flowlens.tables import FlowTables

DETECTOR = "detector"
FOREST_AS_GIVEN = "forest_as_given"
RETRAINED = "retrained"
NORMAL_TRAFFIC = "normal_traffic"
ALERT_THRESHOLD = "alert_threshold"


def tables(spark: SparkSession, data_dir: str) -> FlowTables:
    return FlowTables(spark, data_dir)


def measurements(df: DataFrame) -> list[str]:
    """The measurement columns of a flow table, in schema order."""
    return column_span(df.schema, MEASUREMENT_FIRST, MEASUREMENT_LAST)


def catalog_vocabulary(t: FlowTables) -> Vocabulary:
    return Vocabulary.from_catalog(t.feature_catalog(), CATEGORICAL)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder and return the written table,
    which cuts the lineage of what comes after."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def input_tag(t: FlowTables, names: list[str]) -> str:
    """Fingerprint of the named input tables, stored with saved models."""
    return fingerprint(t.spark, [t.path(n) for n in names])


# Detectors loaded in this process, by application and folder.
_LOADED: dict[str, object] = {}


def saved_detector(t: FlowTables, name: str, inputs: list[str], train):
    """The newest detector saved under ``name`` from unchanged inputs, or a
    new one from ``train(t)``, which must save it and return its folder.

    A saved folder is never changed, so a detector loaded once is kept for
    later jobs of the same process.
    """
    from flowlens.operators.model import Detector
    tag = input_tag(t, inputs)
    folder = t.workspace.latest_complete("models", name, tag=tag)
    if folder is None:
        folder = train(t)
    key = f"{t.spark.sparkContext.applicationId}:{folder}"
    if key not in _LOADED:
        _LOADED[key] = Detector.load(t.spark, folder)
    return _LOADED[key]

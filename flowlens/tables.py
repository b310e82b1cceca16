"""Access to a folder of flow tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import Workspace


def stream_path(path: str) -> str:
    """``path`` in a form that a file stream accepts for one file as well as for
    a folder of files. A stream takes a plain path for a folder; a pattern that
    fits this name alone stands for either."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class FlowTables:
    """The flow tables of one dataset folder and its work area.

    ``train_flows`` holds labelled flows, ``test_flows`` flows to be scored,
    ``export_lines`` a CSV export as raw lines, ``topic_records`` the messages
    of the feature topic and ``feature_catalog`` the detector's feature order.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._workspace: Workspace | None = None

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The stored table: one file or a folder of files."""
        return self.spark.read.parquet(self.path(name))

    @property
    def workspace(self) -> Workspace:
        if self._workspace is None:
            self._workspace = Workspace(self.spark, self.data_dir)
        return self._workspace

    def train_flows(self) -> DataFrame:
        return self.read("train_flows")

    def test_flows(self) -> DataFrame:
        return self.read("test_flows")

    def export_lines(self) -> DataFrame:
        return self.read("export_lines")

    def topic_records(self) -> DataFrame:
        return self.read("topic_records")

    def feature_catalog(self) -> DataFrame:
        return self.read("feature_catalog")

"""Flows that deviate from normal traffic, without any knowledge of attacks.

Normal flows are described by the centre of their measurements and by how these
vary together. Measurements of traffic span many orders of magnitude, so each is
first put on a scale that is linear near zero and logarithmic beyond. The score of
a flow is its squared distance from the centre in units of the normal spread (the
Mahalanobis distance): a value is unusual not only when it is extreme, but also
when it does not fit the flow's other values.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import col, present
from flowlens.functions.frames import small_frame
from flowlens.session import mark_complete, write_tag

#: Added to every variance, so that columns that repeat each other have a distance too.
RIDGE = 1e-3
#: Beyond any finite measurement on the scale used here.
LARGEST = 1000.0


@dataclass
class NormalTraffic:
    """What normal flows look like, and the score that few of them exceed.

    ``axes`` holds one row for each measurement: weights over it and the ones
    before. Along these axes normal flows vary independently, by one unit.
    """

    columns: list[str]
    fills: list[float]
    centre: list[float]
    axes: list[list[float]]
    limit: float = 0.0

    def _scaled(self, df: DataFrame) -> list[Column]:
        """The measurements as the model sees them; missing ones take the mean."""
        return [F.greatest(F.least(F.asinh(F.coalesce(present(df.schema[c]).cast("double"), F.lit(fill))),
                                   F.lit(LARGEST)), F.lit(-LARGEST))
                for c, fill in zip(self.columns, self.fills)]

    def score(self, flows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, ``score`` and ``unusual`` (the score exceeds the limit) for
        every flow. Flows with equal measurements have equal scores."""
        names = [f"_{i}" for i in range(len(self.columns))]
        away = flows.select(*[col(c).alias(c) for c in keep],
                            *[(x - F.lit(m)).alias(n) for x, m, n in zip(self._scaled(flows), self.centre, names)])
        along = away.select(*[col(c) for c in keep], *[
            sum((F.col(n) * F.lit(w) for n, w in zip(names, weights) if w), F.lit(0.0)).alias(f"_{n}")
            for n, weights in zip(names, self.axes)])
        score = sum((F.col(f"_{n}") * F.col(f"_{n}") for n in names), F.lit(0.0))
        return along.select(*[col(c) for c in keep], score.alias("score")).withColumn(
            "unusual", F.col("score") > F.lit(self.limit))

    def save(self, spark: SparkSession, folder: str, tag: str | None = None) -> str:
        """Write the model into a new folder and mark it complete."""
        small_frame(spark, [(json.dumps(asdict(self)),)], "value string").coalesce(1).write.text(f"{folder}/model")
        if tag is not None:
            write_tag(spark, folder, tag)
        mark_complete(spark, folder)
        return folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NormalTraffic":
        return cls(**json.loads(spark.read.text(f"{folder}/model").first()["value"]))


def learn_normal_traffic(flows: DataFrame, columns: list[str], exceeding: float = 0.01) -> NormalTraffic:
    """Describe ``flows``, all of them normal, by their ``columns``.

    About the share ``exceeding`` of them scores above the limit. A column
    without values, or with one value only, has no spread: there, any other value
    counts by its distance alone. Without any flow nothing is unusual.
    """
    means = flows.agg(*[F.avg(present(flows.schema[c]).cast("double")).alias(f"m{i}")
                        for i, c in enumerate(columns)], F.count(F.lit(1))).first()
    *means, count = means
    fills = [0.0 if m is None else float(m) for m in means]
    size = len(columns)
    model = NormalTraffic(list(columns), fills, [0.0] * size, [[0.0] * size] * size, float("inf"))
    if not count:
        return model
    names = [f"_{i}" for i in range(size)]
    vectors = VectorAssembler(inputCols=names, outputCol="v").transform(
        flows.select(*[x.alias(n) for x, n in zip(model._scaled(flows), names)])).select("v")
    seen = vectors.agg(Summarizer.metrics("mean", "std").summary(F.col("v")).alias("s")).first()["s"]
    spread = seen["std"].toArray()
    spread[~(spread > 1e-9)] = 1.0
    together = np.eye(size)
    if count > 1:
        together = np.nan_to_num(Correlation.corr(vectors, "v").first()[0].toArray(), nan=0.0)
        np.fill_diagonal(together, 1.0)
    axes = np.linalg.inv(np.linalg.cholesky(together + RIDGE * np.eye(size))) / spread
    model.centre, model.axes = seen["mean"].toArray().tolist(), axes.tolist()
    scores = model.score(flows, [])
    model.limit = float(scores.agg(F.percentile_approx("score", 1 - exceeding, 10_000)).first()[0])
    return model

"""The attack classifier: a multiclass random forest over the indicator
vector, its persistence, batch scoring and feature importances.

Training input is reduced before the forest sees it. With only categorical
features, rows that share a feature combination and a class are
interchangeable, so they are counted into weighted units: one per
combination, class and hash bucket of the row key. The forest trains on the
units with their counts as instance weights. The unit table is bounded by
combinations × classes × buckets however many rows there are, and the
buckets keep the bootstrap close to a per-row one, because each bucket is
resampled on its own.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import col
from flowlens.operators.cleaning import column_means, impute_mean
from flowlens.operators.features import FEATURES_COL, Vocabulary
from flowlens.session import mark_complete, write_tag
from flowlens.functions.frames import small_frame

DEFAULT_TREES = 100
DEFAULT_SEED = 42
# Spark's deepest allowed tree; the default depth of 5 cannot separate
# 155 one-hot features.
DEFAULT_DEPTH = 30
BOOTSTRAP_BUCKETS = 16
# Combinations of positions whose answers every executor can hold (some 100 MB).
FEW_COMBINATIONS = 1_000_000
LABEL_INDEX = "label_index"
PREDICTION = "prediction"
PREDICTED = "predicted"
ATTACK_SCORE = "attack_score"
CATEGORICAL_FEATURES = "categorical_features"


@dataclass
class Detector:
    """A fitted encoder and forest with their feature order and classes."""

    vocabulary: Vocabulary
    encoder: PipelineModel
    forest: PipelineModel
    classes: list[str]
    numeric_columns: list[str] = field(default_factory=list)
    numeric_means: dict[str, float | None] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return self.vocabulary.features + list(self.numeric_columns)

    @property
    def forest_model(self):
        return self.forest.stages[0]

    def classify_vectors(self, df: DataFrame, features: str = FEATURES_COL, normal: str | None = None) -> DataFrame:
        """Add ``predicted`` (class name) to rows that hold a feature vector.

        With the name of the ``normal`` class, also add ``attack_score``: 1 minus
        the probability of that class, so 1 if the forest does not know it.
        """
        frame = df if features == FEATURES_COL else df.withColumnRenamed(features, FEATURES_COL)
        scored = self.forest.transform(frame)
        if normal is not None:
            chance = (vector_to_array("probability")[self.classes.index(normal)]
                      if normal in self.classes else F.lit(0.0))
            scored = scored.withColumn(ATTACK_SCORE, 1 - chance)
        return scored.drop("rawPrediction", "probability", PREDICTION)

    def classify_arrays(self, df: DataFrame, array_col: Column, normal: str | None = None) -> DataFrame:
        """As ``classify_vectors`` for rows holding the features as
        ``array<double>`` in the detector's feature order."""
        return self.classify_vectors(df.withColumn(FEATURES_COL, array_to_vector(array_col)), normal=normal).drop(
            FEATURES_COL)

    def score(self, flows: DataFrame, normal: str | None = None) -> DataFrame:
        """Add ``predicted`` to flows given their raw categorical columns, and
        ``attack_score`` if the ``normal`` class is named.

        The flows are never filtered: a value outside the vocabulary (null,
        untidy or unseen) gives an all-zero block. With categorical features
        only, the forest's answer depends on the block positions alone, so it
        is asked once for every combination of positions that occurs and joined
        back. Other detectors run the forest on each row.
        """
        found = [PREDICTED] if normal is None else [PREDICTED, ATTACK_SCORE]
        if self.numeric_columns:
            frame = impute_mean(flows, self.numeric_columns, self.numeric_means)
            scored = self.classify_vectors(self.encoder.transform(frame), normal=normal)
            return scored.select(*[col(c) for c in flows.columns], *found)
        indexed = PipelineModel(self.encoder.stages[:-2]).transform(flows)
        positions = [f"{c}_pos" for c in self.vocabulary.columns]
        vectors = PipelineModel(self.encoder.stages[-2:]).transform(indexed.select(*positions).distinct())
        answers = self.classify_vectors(vectors, normal=normal).select(*positions, *found)
        if math.prod(len(self.vocabulary.categories[c]) + 1 for c in self.vocabulary.columns) <= FEW_COMBINATIONS:
            answers = F.broadcast(answers)
        return indexed.join(answers, positions, "left").select(*[col(c) for c in flows.columns], *found)

    def importances(self, spark: SparkSession) -> DataFrame:
        """``(feature, importance, importance_rank)``, most important first;
        ties ranked by feature name in code-point order."""
        values = self.forest_model.featureImportances.toArray().tolist()
        rows = sorted(zip(self.features, values), key=lambda r: (-r[1], r[0]))
        return small_frame(spark, 
            [(name, float(v), rank) for rank, (name, v) in enumerate(rows, start=1)],
            "feature string, importance double, importance_rank int")

    # Persistence ------------------------------------------------------------

    def save(self, spark: SparkSession, folder: str, tag: str | None = None) -> str:
        """Write encoder, forest and metadata into a new folder, then mark it
        complete. The folder must not exist yet."""
        self.encoder.save(f"{folder}/encoder")
        self.forest.save(f"{folder}/forest")
        meta = json.dumps({"vocabulary": json.loads(self.vocabulary.to_json()),
                           "features": self.features, "classes": self.classes,
                           "numeric_columns": self.numeric_columns,
                           "numeric_means": self.numeric_means})
        small_frame(spark, [(meta,)], "value string").coalesce(1).write.text(f"{folder}/meta")
        if tag is not None:
            write_tag(spark, folder, tag)
        mark_complete(spark, folder)
        return folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Detector":
        meta = json.loads(spark.read.text(f"{folder}/meta").first()["value"])
        vocab = Vocabulary.from_json(json.dumps(meta["vocabulary"]))
        return cls(vocab, PipelineModel.load(f"{folder}/encoder"),
                   PipelineModel.load(f"{folder}/forest"), list(meta["classes"]),
                   list(meta.get("numeric_columns", [])), dict(meta.get("numeric_means", {})))


def _forest(trees: int, seed: int, depth: int, weighted: bool) -> RandomForestClassifier:
    # Deep trees: caching node ids spares re-walking every tree at each
    # level, and a larger statistics budget splits more nodes per pass.
    forest = RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol=LABEL_INDEX, numTrees=trees, seed=seed,
        maxDepth=depth, featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
        cacheNodeIds=True, maxMemoryInMB=1024)
    if weighted:
        forest.setWeightCol("weight")
    return forest


def train_detector(df: DataFrame, vocabulary: Vocabulary, label: str, key: str,
                   trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED,
                   depth: int = DEFAULT_DEPTH, numeric_columns: list[str] | None = None,
                   buckets: int = BOOTSTRAP_BUCKETS) -> Detector:
    """Fit the encoder and a multiclass forest on labelled rows.

    With categorical features only, the forest trains on weighted units (see
    the module notes). With ``numeric_columns`` the measurements are appended
    to the vector after filling missing values with their means on ``df``,
    and the forest trains on the rows themselves.
    """
    numeric_columns = list(numeric_columns or [])
    labelled = df.where(col(label).isNotNull())
    encoder = vocabulary.encoder(labelled)
    index = PipelineModel(encoder.stages[:-2])
    vector_stages = encoder.stages[-2:]
    if numeric_columns:
        means = column_means(labelled, numeric_columns)
        filled = impute_mean(labelled, numeric_columns, means)
        cat_vector = PipelineModel(vector_stages[:-1] + [VectorAssembler(
            inputCols=vector_stages[-1].getInputCols(), outputCol=CATEGORICAL_FEATURES)])
        assembler = VectorAssembler(inputCols=[CATEGORICAL_FEATURES] + numeric_columns,
                                    outputCol=FEATURES_COL, handleInvalid="keep")
        encoder = PipelineModel(index.stages + cat_vector.stages + [assembler])
        # Dealt out by key; the session sets how many partitions there are.
        rows = encoder.transform(filled.repartition(col(key))).select(FEATURES_COL, col(label).alias(label))
        label_model = StringIndexer(inputCol=label, outputCol=LABEL_INDEX,
                                    stringOrderType="alphabetAsc").fit(rows)
        train = label_model.transform(rows).persist()
        model = _forest(trees, seed, depth, weighted=False).fit(train)
    else:
        means = {}
        pos_cols = [f"{c}_pos" for c in vocabulary.columns]
        bucket = F.pmod(F.xxhash64(col(key)), F.lit(buckets))
        units = (index.transform(labelled)
                 .groupBy(*pos_cols, col(label).alias(label), bucket.alias("bucket"))
                 .agg(F.count(F.lit(1)).cast("double").alias("weight")))
        vectors = PipelineModel(vector_stages).transform(units)
        label_model = StringIndexer(inputCol=label, outputCol=LABEL_INDEX,
                                    stringOrderType="alphabetAsc").fit(vectors)
        train = (label_model.transform(vectors).select(FEATURES_COL, LABEL_INDEX, "weight")
                 .repartition(vectors.sparkSession.sparkContext.defaultParallelism).persist())
        model = _forest(trees, seed, depth, weighted=True).fit(train)
    train.unpersist()
    classes = list(label_model.labels)
    forest = PipelineModel([model, IndexToString(inputCol=PREDICTION, outputCol=PREDICTED,
                                                 labels=classes)])
    return Detector(vocabulary, encoder, forest, classes, numeric_columns,
                    {k: v for k, v in means.items()})

"""Categorical feature encoding: vocabularies, one-hot positions and the
MLlib stages that turn ``proto``, ``service`` and ``state`` into a sparse
indicator vector."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer,
                                StringIndexerModel, VectorAssembler)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import col
from flowlens.functions.frames import small_frame
from flowlens.functions.ranking import number_rows

# Stands in for a null category inside MLlib indexers, which cannot hold null
# labels; a NUL character does not occur in real category text.
NULL_TOKEN = "\u0000"
FEATURES_COL = "features"


def feature_name(column: str, category: str | None) -> str:
    """``<column>_<category>``; the null category is named ``<column>_None``."""
    return f"{column}_{'None' if category is None else category}"


@dataclass
class Vocabulary:
    """Ordered categories of each encoded column.

    Blocks follow ``columns``; within a block the categories keep their order
    and a null category, if any, comes last. Positions are 1-based over all
    blocks, which is the order of the feature vector.
    """

    columns: list[str]
    categories: dict[str, list[str | None]] = field(default_factory=dict)

    @property
    def size(self) -> int:
        return sum(len(self.categories[c]) for c in self.columns)

    def entries(self) -> list[tuple[int, str, str | None, str]]:
        """``(position, column, category, feature)`` in vector order."""
        out, position = [], 0
        for c in self.columns:
            for category in self.categories[c]:
                position += 1
                out.append((position, c, category, feature_name(c, category)))
        return out

    @property
    def features(self) -> list[str]:
        return [e[3] for e in self.entries()]

    def offsets(self) -> dict[str, int]:
        """Position of the first feature of each block, minus one."""
        out, start = {}, 0
        for c in self.columns:
            out[c] = start
            start += len(self.categories[c])
        return out

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return small_frame(spark, 
            self.entries(), "position int, column_name string, category string, feature string")

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "categories": self.categories})

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        data = json.loads(text)
        return cls(list(data["columns"]), {k: list(v) for k, v in data["categories"].items()})

    @classmethod
    def from_catalog(cls, catalog: DataFrame, columns: list[str] | tuple[str, ...]) -> "Vocabulary":
        """The vocabulary a feature catalog lists, in its position order.

        The catalog has ``position``, ``feature``, ``source_column`` and
        ``category``, one row per feature of the detector.
        """
        rows = catalog.orderBy("position").collect()
        categories = {c: [] for c in columns}
        for r in rows:
            if r["source_column"] in categories:
                categories[r["source_column"]].append(r["category"])
        return cls(list(columns), categories)

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str] | tuple[str, ...]) -> "Vocabulary":
        """Distinct values of each column sorted by code points, then one null
        category if the column has nulls. Values are taken exactly."""
        categories = {c: [] for c in columns}
        for r in distinct_categories(df, columns).collect():
            categories[r["column_name"]].append(r["category"])
        for c in columns:
            # Code-point order, which is also Spark's order for strings.
            categories[c].sort(key=lambda v: (v is None, v or ""))
        return cls(list(columns), categories)

    # MLlib stages -----------------------------------------------------------

    def _token_col(self, c: str) -> str:
        return f"{c}__token" if None in self.categories[c] else c

    def index_stages(self) -> list:
        """Stages adding ``<column>_pos``: the 0-based index of the category
        within its block, or the block size for a value outside it."""
        stages = []
        tokens = [c for c in self.columns if None in self.categories[c]]
        if tokens:
            selects = ", ".join(
                f"coalesce(`{c}`, char(0)) AS `{c}__token`" for c in tokens)
            stages.append(SQLTransformer(statement=f"SELECT *, {selects} FROM __THIS__"))
        for c in self.columns:
            labels = [NULL_TOKEN if v is None else v for v in self.categories[c]]
            stages.append(StringIndexerModel.from_labels(
                labels, inputCol=self._token_col(c), outputCol=f"{c}_pos", handleInvalid="keep"))
        return stages

    def vector_stages(self, indexed: DataFrame, output_col: str = FEATURES_COL) -> list:
        """Stages turning the ``_pos`` columns into one sparse indicator
        vector. The slot for values outside the vocabulary is the one the
        encoder drops, so such a value gives an all-zero block."""
        encoder = OneHotEncoder(inputCols=[f"{c}_pos" for c in self.columns],
                                outputCols=[f"{c}_vec" for c in self.columns],
                                dropLast=True).fit(indexed.limit(0))
        assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in self.columns],
                                    outputCol=output_col)
        return [encoder, assembler]

    def encoder(self, df: DataFrame, output_col: str = FEATURES_COL) -> PipelineModel:
        """A fitted pipeline from the raw columns to the indicator vector."""
        index = PipelineModel(self.index_stages())
        return PipelineModel(index.stages + self.vector_stages(index.transform(df), output_col))

    # Plain expressions ------------------------------------------------------

    def position_expr(self, c: str) -> Column:
        """1-based vector position of the row's category in block ``c``, or
        null when the value lies outside the vocabulary."""
        offset = self.offsets()[c]
        pairs = []
        null_position = None
        for i, category in enumerate(self.categories[c], start=1):
            if category is None:
                null_position = offset + i
            else:
                pairs += [F.lit(category), F.lit(offset + i)]
        value = col(c).cast("string")
        lookup = F.try_element_at(F.create_map(*pairs), value) if pairs else F.lit(None)
        if null_position is None:
            return lookup.cast("int")
        return F.when(value.isNull(), F.lit(null_position)).otherwise(lookup).cast("int")

    def indicator_array(self) -> Column:
        """``array<double>`` of the vocabulary size: 1.0 at the positions of
        the row's categories, 0.0 elsewhere.

        A block is cut from a row of zeros with a single 1.0 in the middle, so
        each category is looked up once however large the vocabulary is.
        """
        blocks = []
        for c, offset in self.offsets().items():
            size = len(self.categories[c])
            zeros = F.array_repeat(F.lit(0.0), F.lit(size))
            window = F.concat(zeros, F.array(F.lit(1.0)), zeros)
            place = F.coalesce(self.position_expr(c) - offset, F.lit(size + 1))
            blocks.append(F.slice(window, F.lit(size + 2) - place, F.lit(size)))
        return F.concat(*blocks) if blocks else F.array().cast("array<double>")


def distinct_categories(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``(column_name, category)`` for every distinct value, null included.

    Found with a partial aggregation, so repeated values collapse inside each
    partition before the shuffle.
    """
    long = df.select(*[col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "category")
    return long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("rows"))


def vocabulary_table(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``(position, column_name, category, feature)``, as ``Vocabulary.fit`` orders
    them, kept as a table: no category passes through the driver."""
    block = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    found = distinct_categories(df, columns).select("column_name", "category", F.lit(0).alias("every"))
    numbered = number_rows(found, "every", [block.asc(), F.col("category").isNull().asc(), F.asc("category")], "position")
    return numbered.select(
        F.col("position").cast("int").alias("position"), "column_name", "category",
        F.concat("column_name", F.lit("_"), F.coalesce("category", F.lit("None"))).alias("feature"))

"""Hash trees over the rows of a table, with a proof for every row.

A manifest lets a reader check one row against a single published digest. Rows
are the leaves of a tree for each group, and the groups' roots those of a tree
above them. A row's witness lists the digests beside its path to the root.

Witnesses grow while rows are appended from left to right. An open subtree keeps
the siblings met so far for all leaves below it, and each completed run of
siblings extends them. Many tasks append at once: positions are cut into aligned
blocks, each a whole subtree, and the roots of the blocks are appended in turn,
until one is left. A group of any size is thus spread over tasks, and what all
leaves of a block have in common above it is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.groups import whole_groups
from flowlens.llm.stored import stored

#: Nodes with a common parent.
ARITY = 3
#: Levels of a block, which then has 6,561 leaves.
LEVELS = 8
#: Rows handled at once.
ROWS = 20_000

WITNESS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values: ``-`` for null, else the length in bytes, a colon
    and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with the siblings of its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text, from the leaf to the root."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step.before, step.after)), "")


class Subtree:
    """A completed subtree. ``before`` and ``after`` are the siblings that its
    parent put beside it."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.before, self.after, self.parent = digest, None, None, None


class Appender:
    """A tree that grows by one leaf at a time."""

    def __init__(self):
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: str) -> Subtree:
        leaf = Subtree(digest)
        self._add(leaf, 0)
        return leaf

    def _add(self, node: Subtree, level: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node.digest for node in run]
        parent = Subtree(sha256("".join(digests).encode()).hexdigest())
        for k, node in enumerate(run):
            node.before, node.after, node.parent = "".join(digests[:k]), "".join(digests[k + 1:]), parent
        self._add(parent, level + 1)

    def finish(self, levels: int | None) -> None:
        """Close what is open, up to ``levels`` or else until one node is left."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self._close(level)
            level += 1


def _witnesses(rows: list[Subtree]) -> tuple[pa.Array, list[str]]:
    before, after, offsets, tops = [], [], [0], []
    for node in rows:
        while node.parent:
            before.append(node.before)
            after.append(node.after)
            node = node.parent
        offsets.append(len(before))
        tops.append(node.digest)
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                       names=["before", "after"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps), tops


def _grow(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Append the leaves of every block, which come in order of position."""
    for table in whole_groups(batches, ["tree", "block"], ROWS):
        leaves, current, tree = [], None, Appender()
        for key, block, digest in zip(*(table[c].to_pylist() for c in ("tree", "block", "digest"))):
            if (key, block) != current:
                if current:
                    tree.finish(levels if current[1] else None)
                current, tree = (key, block), Appender()
            leaves.append(tree.append(digest))
        # Only the first block of a tree can be its only one.
        tree.finish(levels if current[1] else None)
        witness, tops = _witnesses(leaves)
        for batch in table.append_column("witness", witness).append_column("top", pa.array(tops)).to_batches():
            yield batch


def _grown(leaves: DataFrame, levels: int) -> DataFrame:
    """Add ``witness`` and ``top``, the root, to ``(tree, position, digest, ...)``."""
    size = ARITY ** levels
    blocks = leaves.withColumn("block", F.expr(f"position div {size}"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    grown = stored(blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
                   .mapInArrow(partial(_grow, levels=levels), f"{schema}, witness {WITNESS}, top string"), "hash-trees")
    if not grown.agg(F.max("block")).first()[0]:
        return grown
    roots = grown.where(f"position % {size} = 0").select("tree", F.col("block").alias("position"),
                                                          F.col("top").alias("digest"))
    above = stored(_grown(roots, levels).select("tree", F.col("position").alias("block"), F.col("witness").alias("more"),
                                        F.col("top").alias("root")), "block-witnesses")
    return grown.join(above, ["tree", "block"]).withColumns(
        {"witness": F.concat("witness", "more"), "top": F.col("root")}).drop("more", "root")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, which counts the rows of each ``tree`` in ``order``."""
    keys = ["tree", *order]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
                    "ordered-rows")
    # Where a tree spans partitions, each part begins after those before it.
    spans = ranged.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    earlier = F.expr("coalesce(sum(n) over (partition by tree order by part "
                     "rows between unbounded preceding and 1 preceding), 0)")
    spans = stored(spans.select("tree", "part", (earlier - F.col("start")).alias("shift")), "spans")
    return ranged.join(spans, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop(
        "part", "at", "shift")


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf",
             levels: int = LEVELS) -> DataFrame:
    """Hash trees over ``rows``, whose column ``leaf`` holds their digests.

    The rows of a ``group`` ascend by ``order``, then by digest. Every three
    consecutive nodes, and what is left at the end, get a common parent until one
    node is left. The groups' roots, in the order of the groups' names (null
    first, then by bytes), form one more tree in the same way.

    Adds to every row ``witness``, the siblings from the leaf to the root by level
    (``before`` and ``after`` the path), ``subroot`` of its group, and ``root``.
    See ``fold`` for checking a row. One task grows ``levels`` levels at once. A group or table of one row is its own root.
    Repeated rows are separate leaves. An empty table gives an empty result.
    """
    # A null group and an empty name differ, and sort in this order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    sort = [F.col(c).alias(f"order_{k}") for k, c in enumerate(order)]
    leaves = rows.select(tree.alias("tree"), *sort, F.col(leaf).alias("digest"), kept)
    numbered = _numbered(leaves, [f"order_{k}" for k in range(len(order))] + ["digest"])
    grown = _grown(numbered.select("tree", "position", "digest", "row"), levels)
    groups = grown.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                F.col("top").alias("digest"))
    above = stored(_grown(_numbered(groups, ["name"]), levels).select(
        F.col("name").alias("tree"), F.col("witness").alias("more"), F.col("top").alias("root")), "group-witnesses")
    return grown.join(above, "tree").select(
        "row.*", F.concat("witness", "more").alias("witness"), F.col("top").alias("subroot"), "root")

"""Near-duplicate documents by the Jaccard similarity of word n-grams.

The n-grams of a text are hashed into groups, and the counts by group make the
text a point. The sum of the coordinate-wise minima of two points is never less
than the number of n-grams that the texts share, and the same sum over two
bounding boxes holds for all pairs between them. An R-tree over such points, here
a single level of leaves, therefore loses no pair when it drops boxes whose sum is
too small.

One tree over a whole corpus would prune little, for all prose looks alike in
a few dozen counts. So points meet only where two texts can be similar at all:
they must share one of their rarest n-grams. The steps are

1. distinct n-gram sets, each with its point and its rarest n-grams;
2. every set is tried against the first set holding the same rare n-gram;
   pairs whose bound suffices are checked exactly, and linked sets are merged;
3. where sets around such a first set are still apart, their R-tree finds the
   pairs that can be similar. First every component tries its few most promising
   pairs, which settles groups of near copies; then all pairs left are checked.

A group of thousands of near copies is thus linked through its first member,
and no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.bytescan import (LOWER, U64, SliceHasher, mix, ngram_hashes, ranges, signed,
                                   text_chunks, word_bounds)
from flowlens.llm.graph import components
from flowlens.llm.groups import whole_groups
from flowlens.llm.stored import document_key, stored, text_mark

#: Groups that n-grams are hashed into: the dimensions of a point.
GROUPS = 256
#: Largest count in a point. Pairs of sets beyond this size skip the bound.
HIGHEST = 65535
#: Cells of the table of n-gram frequencies. It has this size for any corpus.
CELLS = 1 << 20
#: Hash values of document ids by which texts are sorted out before a shuffle. This
#: bounds the table that is broadcast, whatever the size of the corpus.
DOC_CELLS = 1 << 20
#: Points in a leaf of the R-tree, and pairs of points compared at once.
LEAF = 16
PAIRS = 50_000
#: Pairs that a component tries before all others.
PROMISING = 3
#: Sets of one neighbourhood joined in one piece; larger ones are cut in blocks.
BLOCK = 2048

_PROFILE = "doc_id long, mark int, size long, high long, low long, rare array<long>, point binary"


def _ngram_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text with words."""
    for first, data, offsets in text_chunks(column):
        starts, ends, bounds = word_bounds(data, offsets)
        if not len(starts):
            continue
        tokens = SliceHasher(LOWER[data])(starts, ends)
        grams = ngram_hashes(tokens, words)
        for i in range(len(offsets) - 1):
            low, high = int(bounds[i]), int(bounds[i + 1])
            if high - low >= words:
                found = np.sort(grams[low:high - words + 1])
                yield first + i, found[np.append(True, found[1:] != found[:-1])]
            elif high > low:
                yield first + i, ngram_hashes(tokens[low:high], high - low)


def _count_cells(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            starts, ends, _ = word_bounds(data, offsets)
            grams = ngram_hashes(SliceHasher(LOWER[data])(starts, ends), words)
            counts += np.bincount((grams >> U64(44)).astype(np.int64), minlength=CELLS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])


def _rarity(documents: DataFrame, words: int) -> np.ndarray:
    """For each of the CELLS cells, the binary logarithm of its n-grams in the
    whole corpus. The table has a fixed size, so the driver can hold it."""
    cells = (documents.select("text").mapInArrow(partial(_count_cells, words=words), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    levels = np.zeros(CELLS, dtype=np.uint8)
    levels[cells["cell"].to_numpy()] = np.log2(cells["n"].to_numpy()).astype(np.uint8)
    return levels


def _profiles(batches: Iterable[pa.RecordBatch], words: int, percent: int, levels) -> Iterator[pa.RecordBatch]:
    levels = levels.value
    for batch in batches:
        rows = batch.num_rows
        size, high, low = (np.zeros(rows, dtype=np.int64) for _ in range(3))
        rare: list = [None] * rows
        point: list = [None] * rows
        for row, grams in _ngram_sets(batch.column("text"), words):
            n = len(grams)
            size[row] = n
            high[row] = signed(np.add.reduce(mix(grams), keepdims=True))[0]
            low[row] = signed(np.add.reduce(mix(grams ^ U64(0xA5A5A5A5)), keepdims=True))[0]
            # One order for all sets: by rarity, then by hash. Two sets that are
            # similar enough share an n-gram among the first of both.
            ordered = (levels[(grams >> U64(44)).astype(np.int64)].astype(U64) << U64(57)) | (grams >> U64(7))
            first = n - (percent * n + 99) // 100 + 1
            rare[row] = signed(np.partition(ordered, first - 1)[:first] if first < n else ordered)
            point[row] = np.bincount((grams & U64(GROUPS - 1)).astype(np.int64),
                                     minlength=GROUPS).clip(max=HIGHEST).astype(np.uint16).tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("mark"), pa.array(size), pa.array(high), pa.array(low),
             pa.array(rare, pa.list_(pa.int64())), pa.array(point, pa.binary())],
            names=["doc_id", "mark", "size", "high", "low", "rare", "point"])


def _hashed_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, parts = [], []
        for row, grams in _ngram_sets(batch.column("text"), words):
            rows.append((signed(np.add.reduce(mix(grams), keepdims=True))[0],
                         signed(np.add.reduce(mix(grams ^ U64(0xA5A5A5A5)), keepdims=True))[0]))
            parts.append(grams.tobytes())
        high, low = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(parts, pa.binary())],
            names=["high", "low", "grams"])


def _points(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, GROUPS)


def _enough(shared, size_a, size_b, percent: int):
    """Whether ``shared`` n-grams make sets of these sizes similar enough."""
    return shared * (100 + percent) >= percent * (size_a + size_b)


def _can_share(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed minima of two points, or of the upper corners of two
    boxes whose least sizes are given, leave room for the similarity asked for."""
    shared = np.minimum(a, b).sum(axis=1, dtype=np.int64)
    return _enough(shared, size_a, size_b, percent) | (np.minimum(size_a, size_b) > HIGHEST)


def _bounded(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose summed minima allow the similarity asked for."""
    for batch in batches:
        if batch.num_rows:
            good = _can_share(_points(batch.column("point_a")), _points(batch.column("point_b")),
                              batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))


def _verified(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("grams_a"), batch.column("grams_b")
        good = np.zeros(batch.num_rows, dtype=bool)
        for i in range(batch.num_rows):
            a = np.frombuffer(left[i].as_buffer(), dtype=U64)
            b = np.frombuffer(right[i].as_buffer(), dtype=U64)
            both = np.concatenate([a, b])
            both.sort()
            good[i] = _enough(int((both[1:] == both[:-1]).sum()), len(a), len(b), percent)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(good)],
                                         names=["a", "b", "linked"])


def _later_in_group(start: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All index pairs i < j of one group, about PAIRS at a time. Item i lies
    in the group that begins at ``start[i]`` and has ``count[i]`` items."""
    later = start + count - np.arange(len(count)) - 1
    slice_of = np.cumsum(later) // PAIRS
    edges = np.append(np.flatnonzero(np.diff(slice_of, prepend=-1)), len(later))
    for low, high in zip(edges[:-1], edges[1:]):
        i = np.repeat(np.arange(low, high), later[low:high])
        yield i, i + 1 + ranges(later[low:high])


def _promising(root: np.ndarray, a: np.ndarray, b: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Indices of the PROMISING most alike pairs of every component."""
    owner, pair = np.concatenate([root[a], root[b]]), np.tile(np.arange(len(a)), 2)
    order = np.lexsort((-likeness[pair], owner))
    owner, pair = owner[order], pair[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner, side="left")
    return np.unique(pair[rank < PROMISING])


def _tree_join(batches: Iterable[pa.RecordBatch], percent: int, every: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of one neighbourhood, in different components, that can be similar.

    Points are packed into leaves by component and size. A pair of leaves is
    opened only if the minima of their upper corners can hold enough n-grams.
    """
    for table in whole_groups(batches, ["hub", "block_a", "block_b"]):
        hub, block_a, block_b, node, root, size = (
            table[c].to_numpy() for c in ("hub", "block_a", "block_b", "node", "root", "size"))
        order = np.lexsort((node, size, root, block_b, block_a, hub))
        hub, block_a, block_b, node, root, size = (x[order] for x in (hub, block_a, block_b, node, root, size))
        own = table["own"].to_numpy()[order]
        point = _points(table["point"])[order]
        new = np.ones(len(hub), dtype=bool)
        new[1:] = (hub[1:] != hub[:-1]) | (block_a[1:] != block_a[:-1]) | (block_b[1:] != block_b[:-1])
        start = np.flatnonzero(new)
        place = np.arange(len(hub)) - np.repeat(start, np.diff(np.append(start, len(hub))))
        leaf = np.flatnonzero(place % LEAF == 0)
        leaf_end = np.append(leaf[1:], len(hub))
        upper = np.maximum.reduceat(point, leaf, axis=0)
        least = np.minimum.reduceat(size, leaf)
        lone = np.where(np.minimum.reduceat(root, leaf) == np.maximum.reduceat(root, leaf), root[leaf], -1)
        group = np.cumsum(new)[leaf]
        group_start = np.searchsorted(group, group, side="left")
        group_count = np.searchsorted(group, group, side="right") - group_start
        chosen = [(k, k) for k in [np.flatnonzero(lone == -1)]]
        for i, j in _later_in_group(group_start, group_count):
            fits = _can_share(upper[i], upper[j], least[i], least[j], percent)
            fits &= (lone[i] == -1) | (lone[i] != lone[j])
            chosen.append((i[fits], j[fits]))
        i, j = (np.concatenate(x) for x in zip(*chosen))
        pairs = np.zeros((2, 0), dtype=np.int64)
        alike = np.zeros(0)
        for at in range(0, len(i), PAIRS // LEAF ** 2 + 1):
            x, y = i[at:at + PAIRS // LEAF ** 2 + 1], j[at:at + PAIRS // LEAF ** 2 + 1]
            width_x, width_y = leaf_end[x] - leaf[x], leaf_end[y] - leaf[y]
            cells = width_x * width_y
            cell, wide = ranges(cells), np.repeat(width_y, cells)
            a, b = np.repeat(leaf[x], cells) + cell // wide, np.repeat(leaf[y], cells) + cell % wide
            keep = (a < b) & (root[a] != root[b]) & ((own[a] != own[b]) | (block_a[a] == block_b[a]))
            a, b = a[keep], b[keep]
            fits = _can_share(point[a], point[b], size[a], size[b], percent)
            a, b = a[fits], b[fits]
            pairs = np.hstack([pairs, [a, b]])
            if not every:
                shared = np.minimum(point[a], point[b]).sum(axis=1, dtype=np.int64)
                alike = np.append(alike, shared / (size[a] + size[b] - shared))
                best = _promising(root, *pairs, alike)
                pairs, alike = pairs[:, best], alike[best]
        a, b = node[pairs]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])


def _doc_cell(column: str) -> Column:
    return F.xxhash64(column).bitwiseAND(F.lit(DOC_CELLS - 1))


def _check(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the whole n-gram sets of ``pairs (a, b)``.

    Most texts are in no pair. They are dropped by a hash of their id where they are
    read, so only the others are shuffled to meet the exact ids.
    """
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        nodes.select("node", "high", "low", "least_doc"), "node"), "paired-nodes")
    cells = needed.select(_doc_cell("least_doc").alias("cell")).distinct()
    texts = (documents.join(F.broadcast(cells), _doc_cell("doc") == F.col("cell"), "left_semi")
             .join(needed.select(F.col("least_doc").alias("doc")).distinct(), "doc", "left_semi"))
    sets = (texts.select("text").mapInArrow(partial(_hashed_sets, words=words), "high long, low long, grams binary")
            .join(needed, ["high", "low"]).dropDuplicates(["node"]).select("node", "grams"))
    sets = stored(sets, "ngram-sets")
    return stored(
        pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")
        .mapInArrow(partial(_verified, percent=percent), "a long, b long, linked boolean"), "checked-pairs")


def _apart(tried: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs around a common hub, in different components, that can be similar."""
    members = (tried.select(F.col("b").alias("hub"), F.col("a").alias("node"))
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    # Pairs with the hub itself are done; members of one component need no more links.
    spread = members.groupBy("hub").agg(F.count("*").alias("n"), F.min("root").alias("r0"), F.max("root").alias("r1"))
    spread = spread.where("r0 < r1").select("hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    pieces = (members.join(spread, "hub").join(nodes.select("node", "size", "point"), "node")
              .withColumn("own", F.expr("cast(pmod(hash(node), blocks) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("hub", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"),
                      "own", "node", "root", "size", "point"))
    keys = ["hub", "block_a", "block_b"]
    return (pieces.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(partial(_tree_join, percent=percent, every=every), "a long, b long").distinct())


def _classified(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Doc and mark of every row, with the size of its set and its component."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), document_key().alias("doc"), "text")
    levels = spark.sparkContext.broadcast(_rarity(documents, words))
    profiles = stored(
        documents.select(F.col("doc").alias("doc_id"), text_mark().alias("mark"), "text")
        .mapInArrow(partial(_profiles, words=words, percent=percent, levels=levels), _PROFILE), "ngram-profiles")
    nodes = stored(
        profiles.where("size > 0").groupBy("high", "low")
        .agg(F.min("doc_id").alias("least_doc"), F.first("size").alias("size"),
             F.first("rare").alias("rare"), F.first("point").alias("point"))
        .withColumn("node", F.monotonically_increasing_id()), "ngram-nodes")

    holders = nodes.select("node", F.explode("rare").alias("gram"))
    hubs = holders.groupBy("gram").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    tried = stored(
        holders.join(hubs.select("gram", "hub"), "gram").where("node > hub")
        .select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), "ngram-hubs")

    points = nodes.select("node", "size", "point")
    sides = tried
    for side in ("a", "b"):
        sides = sides.join(points.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                         F.col("point").alias(f"point_{side}")), side)
    near = stored(sides.mapInArrow(partial(_bounded, percent=percent), "a long, b long"), "bounded-pairs")
    checked = _check(near, nodes, documents, words, percent)
    links = checked.where("linked").select("a", "b")
    roots = stored(components(links), "components")

    for every in (False, True):
        rest = _apart(tried, roots, nodes, percent, every).join(checked, ["a", "b"], "left_anti")
        more = _check(stored(rest, "tree-pairs"), nodes, documents, words, percent)
        checked = checked.unionByName(more)
        known = roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = stored(components(known.unionByName(more.where("linked").select("a", "b"))), "components")

    classes = nodes.select("high", "low", "node", "least_doc").join(roots, "node", "left")
    first = (classes.where("root is not null").groupBy("root").agg(F.min("least_doc").alias("component")))
    classes = stored(classes.join(first, "root", "left")
                     .select("high", "low", F.coalesce("component", "least_doc").alias("component")), "text-classes")
    return (profiles.select("doc_id", "mark", "size", "high", "low").join(classes, ["high", "low"], "left")
            .select(F.col("doc_id").alias("doc"), "mark", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component")))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of word n-grams.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct n-grams of ``words`` words, or
    its whole word sequence if that is shorter. Two documents are linked when
    100 * |intersection| >= ``percent`` * |union|; no linked pair is missed.

    Returns one row per input row: doc_id, ``n_shingles`` (size of the set) and
    ``component_id``, the least doc_id reachable over links. Null texts and
    texts without words have an empty set and stand alone. Rows that repeat an
    id are compared as separate documents. A missing doc_id stays missing and
    counts as less than all others. An empty table gives an empty result.
    """
    missing = F.lit(-(1 << 63))
    return _classified(documents, words, percent).select(
        F.nullif("doc", missing).alias("doc_id"), "n_shingles",
        F.nullif("component", missing).alias("component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the first document of every group of similar ones, with all its
    columns. Rows equal in id and text count as one document and share its fate."""
    later = _classified(documents, words, percent).where("doc != component").select(
        F.col("doc").alias("_doc"), F.col("mark").alias("_mark")).distinct()
    return documents.join(
        later, (document_key() == F.col("_doc")) & (text_mark() == F.col("_mark")), "left_anti")

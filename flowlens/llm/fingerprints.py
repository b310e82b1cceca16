"""Near-duplicate documents by 64-bit similarity fingerprints.

Two fingerprints are linked when few of their bits differ. The 64 bits are cut
into segments of two, and the numbers of one bits in the segments make the
fingerprint a point. The Manhattan distance of two points is never more than the
number of differing bits, so a range join over the points loses no link.

The points are written in unary, two bits for each segment. That makes the
distance a bit count of their exclusive or, and a cell of the grid a bit mask.
With segments dealt to ``b`` strips, a distance of 4 leaves at least ``b - 4``
strips equal. So fingerprints meet in one grid for every choice of strips, in the
cell that these strips name. More strips mean finer cells and more grids; the
number follows from how many different fingerprints there are.

In a cell, links are followed from one fingerprint to the next among those not yet
reached. A group of copies thus gives one link for each copy, not all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.bytescan import LOWER, U64
from flowlens.llm.graph import components
from flowlens.llm.groups import whole_groups
from flowlens.llm.stored import document_key, stored

#: Bytes of a text split into words at once, and n-grams counted at once.
SLICE, COUNTED = 1 << 20, 1 << 16
#: Fingerprints of a cell that one task compares; a larger cell is cut up.
CELL = 1 << 15
#: Cells up to this size are compared pair by pair.
SMALL = 16
SEGMENTS = 32
#: Bits that one segment's count tells, on average.
SEGMENT_BITS = 1.5

_LOWER = LOWER.tobytes()
_BLANK = re.compile(rb"[ \t-\r]")
_hash = partial(xxhash.xxh64_digest, seed=42)


def _ngrams(text: bytes, words: int) -> Iterator[list[bytes]]:
    """Lower-cased word n-grams of a text, repeats included, in bounded lists."""
    start, held, short = 0, [], True
    while start < len(text):
        blank = _BLANK.search(text, start + SLICE)
        end = blank.start() if blank else len(text)
        found = held + text[start:end].translate(_LOWER).split()
        start = end
        if len(found) >= words:
            short = False
            joined = b" ".join(found)
            ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1) - 1
            starts = np.append(0, ends[:-1] + 1)
            for k in range(0, len(found) - words + 1, COUNTED):
                last = ends[k + words - 1:k + words - 1 + COUNTED]
                yield [joined[a:b] for a, b in zip(starts[k:].tolist(), last.tolist())]
            held = found[len(found) - words + 1:]
        else:
            held = found
    if short and held:
        yield [b" ".join(held)]


def _fingerprints(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ones = np.zeros((batch.num_rows, 64), dtype=np.int64)
        total = np.zeros(batch.num_rows, dtype=np.int64)
        waiting: list[bytes] = []
        rows: list[int] = []
        counts: list[int] = []

        def count():
            if rows:
                bits = np.unpackbits(np.frombuffer(b"".join(waiting), dtype=np.uint8)).reshape(-1, 64)
                starts = np.cumsum([0, *counts[:-1]])
                np.add.at(ones, rows, np.add.reduceat(bits, starts, axis=0, dtype=np.int64))
                np.add.at(total, rows, counts)
                waiting.clear(), rows.clear(), counts.clear()

        for row, text in enumerate(batch.column("text")):
            for grams in _ngrams((text.as_py() or "").encode(), words):
                waiting.extend(map(_hash, grams))
                rows.append(row)
                counts.append(len(grams))
                if len(waiting) >= COUNTED:
                    count()
        count()
        bits = np.packbits(2 * ones > total[:, None], axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(bits.view(">i8").ravel().astype(np.int64))], names=["doc", "fingerprint"])


def segment_counts(fingerprint: Column) -> Column:
    """The one bits of every two-bit segment, in unary: 00, 01 or 11."""
    odd = F.lit(0x5555555555555555)
    low, high = fingerprint.bitwiseAND(odd), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(odd)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def strip_masks(fingerprints: int, distance: int) -> list[int]:
    """Masks of the grids, as signed 64-bit numbers.

    Their number balances the rows that meet in the grids against the expected
    comparisons, of which about fifty cost as much as a row. At least two strips
    name a cell, as one alone would leave few cells.
    """
    def work(strips: int) -> float:
        told = SEGMENTS * SEGMENT_BITS * (strips - distance) / strips
        return comb(strips, distance) * (1 + 2 ** (log2(fingerprints + 1) - told) / 50)

    strips = min(range(distance + 2, SEGMENTS), key=work)
    edges = [2 * (SEGMENTS * k // strips) for k in range(strips + 1)]
    strip = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(strip, strips - distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _near(one: np.ndarray, other: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(one ^ other) <= distance


def _reach(prints: np.ndarray, counts: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all linked fingerprints of one cell, one for each
    fingerprint reached."""
    rest, queue = np.arange(len(prints)), []
    while len(rest):
        if queue:
            at = queue.pop()
        else:
            at, rest = rest[0], rest[1:]
        near = _near(counts[rest], counts[at], distance)  # a lower bound
        near[near] = _near(prints[rest[near]], prints[at], distance)
        found, rest = rest[near], rest[~near]
        if len(found):
            queue.extend(found.tolist())
            yield np.full(len(found), prints[at]), prints[found]


def _cell_links(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    keys = ["grid", "cell", "piece_a", "piece_b"]
    for table in whole_groups(batches, keys):
        grid, cell, piece_a, piece_b, prints, counts = (
            table[c].to_numpy() for c in [*keys, "fingerprint", "counts"])
        prints, counts = prints.view(U64), counts.view(U64)
        new = np.ones(len(grid), dtype=bool)
        new[1:] = ((grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])
                   | (piece_a[1:] != piece_a[:-1]) | (piece_b[1:] != piece_b[:-1]))
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(grid)))
        links = []
        small = size <= SMALL
        later = np.repeat(start + size, size) - np.arange(len(grid)) - 1  # members after each one
        first = np.flatnonzero(np.repeat(small, size) & (later > 0))
        for k in range(1, SMALL):
            first = first[later[first] >= k]
            i = first[_near(counts[first], counts[first + k], distance)]
            i = i[_near(prints[i], prints[i + k], distance)]
            links.append((prints[i], prints[i + k]))
        for low, n in zip(start[~small], size[~small]):
            links.extend(_reach(prints[low:low + n], counts[low:low + n], distance))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """``(a, b)``: links that connect all different values of ``fingerprint``
    within ``distance`` differing bits of each other, directly or in steps."""
    masks = strip_masks(prints.count(), distance)
    grids = F.explode(F.array(*[F.struct(F.lit(k).alias("grid"), F.lit(mask).alias("mask"))
                                for k, mask in enumerate(masks)]))
    members = (prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
               .select("*", grids.alias("g"))
               .select("g.grid", F.col("counts").bitwiseAND(F.col("g.mask")).alias("cell"), "fingerprint", "counts"))
    large = stored(members.groupBy("grid", "cell").count().where(F.col("count") > CELL)
                   .select("grid", "cell", F.ceil(2 * F.col("count") / CELL).cast("int").alias("pieces")), "large-cells")
    # A large cell is cut into pieces, and every two pieces meet in a task of their own.
    own = F.pmod(F.xxhash64("fingerprint"), "pieces").cast("int")
    other = F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda k: k != F.col("own"))))
    keys = ["grid", "cell", "piece_a", "piece_b"]
    met = (members.join(large, ["grid", "cell"], "left").withColumn("own", F.coalesce(own, F.lit(0)))
           .withColumn("other", other)
           .select("grid", "cell", F.least("own", "other").alias("piece_a"), F.greatest("own", "other").alias("piece_b"),
                   "fingerprint", "counts"))
    return (met.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(partial(_cell_links, distance=distance), "a long, b long").distinct())


def fingerprint_components(documents: DataFrame, words: int = 5, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A bit of a fingerprint is 1 if it is set in over half of the 64-bit
    hashes (XXH64, seed 42) of the text's n-grams of ``words`` words, repeats
    included. A shorter text is a single n-gram.

    Returns one row per input row: doc_id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the least doc_id reachable over links; no link
    is missed. A text without words, or a null one, has the fingerprint zero and
    is linked like any other. Repeated rows are separate documents with one
    fingerprint. A missing doc_id stays missing and counts as less than all
    others. An empty table gives an empty result.
    """
    prints = stored(documents.select(document_key().alias("doc"), "text").mapInArrow(
        partial(_fingerprints, words=words), "doc long, fingerprint long"), "fingerprints")
    different = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("least")), "different-fingerprints")
    roots = components(stored(fingerprint_links(different, distance), "fingerprint-links"))
    classes = stored(different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "classes")
    first = classes.groupBy("root").agg(F.min("least").alias("component"))
    classes = stored(classes.join(first, "root").select("fingerprint", "component"), "fingerprint-classes")
    missing = F.lit(-(1 << 63))
    return prints.join(classes, "fingerprint").select(
        F.nullif("doc", missing).alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif("component", missing).alias("component_id"))

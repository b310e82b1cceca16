"""Which tokens of two vocabularies cover the same bytes.

Two vocabularies cut one text at different places. Their token ends form two
ascending lists, and merging the lists tells every overlap and every place where
both end. The merge is cut into pieces of equal work: where a diagonal of the
merge crosses its path is found by binary search, so each piece knows its part of
both lists and needs nothing from the others. A group of tokens between two
common ends may span pieces; it is stitched from their common ends.

How often a pair of tokens overlaps in the whole corpus is a sum over blocks of
documents. A block first lists its different pairs with their counts. Only these
lists are summed and joined; each block then gets the totals of its own pairs, so
no task and no driver ever holds the table of all pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from flowlens.llm.stored import stored
from flowlens.llm.tokens import load_vocabulary

#: Steps of a merge in one piece.
PIECE = 1 << 16
#: Bytes of text in a block of documents; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20

_BLOCKS = ("block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
           "pairs array<struct<at: int, a: int, b: int, n: long>>")
_RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``work`` merge steps begin in two ascending lists.

    Equal values are taken from ``a`` first. Both results hold one place for
    every piece and the length of the list at the end.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Does a[middle] come before the value of b that closes the diagonal?
        before = np.zeros(len(diagonal), dtype=bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of overlapping tokens, in order, from the ends of the tokens.

    Both lists end at the same value. Returns the places in ``a`` and in ``b``,
    and whether both tokens of a pair end together, which closes a group.
    """
    first_a, first_b = merge_pieces(a, b, work)
    parts = []
    for i, i_end, j, j_end in zip(first_a[:-1], first_a[1:], first_b[:-1], first_b[1:]):
        mine, other = a[i:i_end], b[j:j_end]
        # Every end closes one overlap: of its token with the one that covers it
        # in the other list. A common end counts once, with the piece's ``a``.
        covered = np.searchsorted(other, mine, side="left")
        covers = i + np.searchsorted(mine, other, side="right")
        alone = (covers == 0) | (a[covers - 1] != other)
        earlier = np.append(0, np.cumsum(alone))
        at = np.arange(len(mine)) + earlier[covered]
        size = len(mine) + int(earlier[-1])
        between = np.ones(size, dtype=bool)
        between[at] = False
        place_a, place_b, together = np.empty(size, np.int64), np.empty(size, np.int64), np.zeros(size, bool)
        place_a[at], place_b[at] = np.arange(i, i_end), j + covered
        place_a[between], place_b[between] = covers[alone], j + np.flatnonzero(alone)
        together[at] = b[j + covered] == mine
        parts.append((place_a, place_b, together))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*parts))


class _Decimal:
    """Ids written as decimal text, each with the sign that follows it."""

    def __init__(self, size: int):
        text = np.char.add(np.arange(size).astype("S"), b"_").astype(f"S{len(str(size)) + 1}")
        self.signs = np.frombuffer(text.tobytes(), dtype=np.uint8).reshape(size, -1)
        self.widths = (self.signs > 0).sum(axis=1)

    def write(self, ids: np.ndarray, after: np.ndarray) -> bytes:
        text, width = self.signs[ids], self.widths[ids]
        text[np.arange(len(ids)), width - 1] = after
        return text[text > 0].tobytes()


def group_text(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
               decimal: _Decimal) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of every group. ``ends_a`` and ``ends_b``
    hold the places of the groups' last tokens."""
    before_a = np.append(0, ends_b[:-1] + 1)
    place_a = np.arange(len(ids_a)) + np.repeat(before_a, np.diff(ends_a, prepend=-1))
    place_b = np.arange(len(ids_b)) + np.repeat(ends_a + 1, np.diff(ends_b, prepend=-1))
    ids = np.zeros(len(ids_a) + len(ids_b), dtype=np.int64)
    after = np.full(len(ids), ord(","), dtype=np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    after[place_a[ends_a]], after[place_b[ends_b]] = ord("|"), ord(";")
    return b"".join(decimal.write(ids[k:k + PIECE], after[k:k + PIECE]) for k in range(0, len(ids), PIECE))[:-1]


class _Block:
    """Documents whose pairs are counted together."""

    def __init__(self, number: int):
        self.number, self.bytes, self.rows, self.links = number, 0, [], []

    def add(self, doc_id, text: str | None, vocabulary_a, vocabulary_b, decimal: _Decimal) -> None:
        row = [doc_id, 0, 0, 0, 0, ""]
        links = np.zeros(0, dtype=np.int64)
        spaced = " " + (text or "")
        a = vocabulary_a.ids(spaced) if text else None
        b = vocabulary_b.ids(spaced) if a is not None else None
        if b is not None:
            place_a, place_b, closes = overlaps(np.cumsum(vocabulary_a.lengths[a]), np.cumsum(vocabulary_b.lengths[b]))
            digest = hashlib.sha256(group_text(a, b, place_a[closes], place_b[closes], decimal)).hexdigest()
            links = a[place_a].astype(np.int64) << 32 | b[place_b]
            row = [doc_id, len(a), len(b), int(closes.sum()), len(links), digest]
        self.bytes += len(spaced)
        self.rows.append(row)
        self.links.append(links)

    def batch(self, id_type: pa.DataType) -> pa.RecordBatch:
        """All rows; the first also carries the block's different pairs."""
        lengths = [len(x) for x in self.links]
        index, pairs = pd.factorize(np.concatenate(self.links))
        counts = np.bincount(index, minlength=len(pairs))
        index = index.astype("<u4")
        edges = np.cumsum([0, *lengths])
        listed = pa.StructArray.from_arrays(
            [pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array((pairs >> 32).astype(np.int32)),
             pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)], names=["at", "a", "b", "n"])
        offsets = np.full(len(self.rows) + 1, len(pairs), dtype=np.int32)
        offsets[0] = 0
        doc_id, *numbers, digest = zip(*self.rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, id_type), pa.array([self.number] * len(self.rows)),
             *[pa.array(x, pa.int64()) for x in numbers], pa.array(digest),
             pa.array([index[x:y].tobytes() for x, y in zip(edges[:-1], edges[1:])], pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets), listed)],
            names=["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs"])


def _align(batches: Iterable[pa.RecordBatch], path_a: str, path_b: str, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    vocabulary_a, vocabulary_b = load_vocabulary(path_a), load_vocabulary(path_b)
    decimal = _Decimal(max(len(vocabulary_a.lengths), len(vocabulary_b.lengths)))
    number = TaskContext.get().partitionId() << 32
    block = _Block(number)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            block.add(doc_id, text.as_py(), vocabulary_a, vocabulary_b, decimal)
            if block.bytes >= BLOCK_BYTES:
                yield block.batch(id_type)
                number += 1
                block = _Block(number)
    if block.rows:
        yield block.batch(id_type)


def _sum_links(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Totals of a block's pairs, summed over the links of each document."""
    count = np.zeros(totals.num_rows + 1, dtype=np.int64)
    best = np.zeros(totals.num_rows + 1, dtype=np.int64)
    at = totals["at"].to_numpy()
    count[at], best[at] = totals["total"].to_numpy(), totals["best"].to_numpy()
    sums = [(int(best[i].sum()), int(count[i].sum()))
            for i in (np.frombuffer(links.as_buffer(), dtype="<u4") for links in documents["links"])]
    n_best, count_sum = zip(*sums) if sums else ((), ())
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    out = documents.select(kept).append_column("n_best", pa.array(n_best, pa.int64()))
    return out.append_column("count_sum", pa.array(count_sum, pa.int64())).select(
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(documents: DataFrame, vocabulary_a: str | None = None,
                 vocabulary_b: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two vocabularies in every text.

    ``vocabulary_a`` and ``vocabulary_b`` are files of byte-level (``.json``) or
    sentencepiece vocabularies that every executor can read. They default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by
    TOKENIZER_DIR. Both encode a space and the text, without special tokens.

    Returns two tables. The first has one row per input row: doc_id, the numbers
    of tokens ``n_a`` and ``n_b``, ``n_groups`` (the parts between common ends),
    ``n_links`` (overlapping pairs), ``n_best`` (links whose pair is the
    commonest in the corpus for its second token, ties included), ``count_sum``
    (corpus counts summed over the links), and ``groups_sha256``, a digest of the
    ids by group. The second has the corpus count of every overlapping pair:
    ``a``, ``b``, ``total``, and ``best``, which is 1 for the commonest of its b.

    A null or empty text, and one that the tokens of either vocabulary do not
    spell, has zeros and an empty digest. Repeated rows count like any others. An
    empty table gives empty results.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    path_a = vocabulary_a or os.path.join(folder, "byte_bpe_50k.json")
    path_b = vocabulary_b or os.path.join(folder, "piece_bpe_32k.model")
    field = documents.schema["doc_id"].dataType
    id_column = f"doc_id {field.simpleString()}"
    blocks = stored(documents.select("doc_id", "text").mapInArrow(
        partial(_align, path_a=path_a, path_b=path_b, id_type=to_arrow_type(field)), f"{id_column}, {_BLOCKS}"),
        "aligned-blocks")
    pairs = blocks.where(F.size("pairs") > 0).select("block", F.inline("pairs"))
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = stored(totals.join(highest, "b").select(
        "a", "b", "total", F.expr("if(total = highest, 1, 0)").alias("best")), "token-pairs")
    found = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("owner"), "at", "total", "best")
    aligned = (blocks.drop("pairs").groupBy("block").cogroup(found.groupBy("owner"))
               .applyInArrow(_sum_links, f"{id_column}, {_RESULT}"))
    return aligned, totals

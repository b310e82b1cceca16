"""Removing passages that occur earlier in the corpus.

A suffix array by prefix doubling would sort one (position, rank) row for
every byte. Hashes of sampled windows take its place. In every window of
``length`` bytes one position is chosen by the window's content alone, so equal
windows choose equal positions:

1. Chosen positions are ranked by their first ``length // 2`` bytes. Spark
   sorts these ranks; a position with a unique rank has no repeated window and
   drops out. Where all windows that chose a position are equal to those of an
   earlier one, they are settled together.
2. The windows left, those at the ends of repeated passages, are ranked by the
   pair (rank of the first half, rank at the offset of one half), sorted again,
   and repeated exactly when an earlier window has the same pair.

Ranks are 64-bit hashes. Many windows may begin in one passage and go on in
different ways, so the second rank has 64 bits of its own: two windows count as
equal when 128 bits agree.

A phrase shorter than ``length`` may stand in a third of all documents and go on
differently in each, so one rank may hold very many second ranks. The commonest
ranks of a sample are therefore split by the second rank. The sample only decides
where rows go; results are the same whatever it finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.bytescan import (U64, SliceHasher, mix, ranges, signed, text_chunks)
from flowlens.llm.groups import whole_groups
from flowlens.llm.stored import document_key, stored, text_mark

#: One row per run of window starts. ``tail`` is the second rank;
#: ``settled`` marks runs already known to be repeated.
_RUNS = "rank long, tail long, doc long, mark int, start int, more int, settled boolean"
_FOUND = "doc long, mark int, start int, more int, open boolean"
#: One document in SAMPLED is looked at to find the ranks to split, at most COMMON.
#: No other rank then holds much more than one in COMMON of all runs.
SAMPLED = 64
COMMON = 10_000
_POSITION = U64((1 << 24) - 1)
_SLICE = 1 << 23


def _earliest(rank, tail, doc, mark, start):
    """Order rows by rank, tail and place; say which begin a (rank, tail) group
    and which ranks hold several tails."""
    order = np.lexsort((start, mark, doc, tail, rank))
    r, t = rank[order], tail[order]
    new_rank = np.ones(len(r), dtype=bool)
    new_rank[1:] = r[1:] != r[:-1]
    kinds = new_rank.copy()
    kinds[1:] |= t[1:] != t[:-1]
    # A row stored twice has the same place twice; neither repeats the other.
    head = np.maximum.accumulate(np.where(kinds, np.arange(len(r)), 0))
    placed = doc[order], mark[order], start[order]
    first = np.logical_and.reduce([x == x[head] for x in placed])
    group = np.cumsum(new_rank) - 1
    several = np.bincount(group, weights=kinds)[group] > 1 if len(r) else kinds
    return order, first, several


def _emit_runs(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Settle repeats within the batch, so that a passage found in a third of
    all documents sends one row per batch to the task that ranks it."""
    if not parts:
        return
    rank, tail, doc, mark, start, more = (np.concatenate(x) for x in zip(*parts))
    order, first, _ = _earliest(rank, tail, doc, mark, start)
    settled = ~first
    rank, tail, doc, mark, start, more = (x[order] for x in (rank, tail, doc, mark, start, more))
    # A settled row only passes through; its rank spreads it over the tasks.
    rank = np.where(settled, signed(mix(rank.view(U64) + start.astype(U64) + doc.view(U64))), rank)
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (rank, tail, doc, mark, start, more, settled)],
        names=["rank", "tail", "doc", "mark", "start", "more", "settled"])


def _chosen_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of window starts that choose the same position."""
    half = length // 2
    hasher = SliceHasher(data)
    halves = hasher.windows(half)
    least = (halves & ~_POSITION) | np.arange(len(halves), dtype=U64)
    span, width = length - half + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    count = len(data) - length + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    starts = np.flatnonzero(np.arange(length, count + length) <= offsets[1:][row])
    if not len(starts):
        return None
    chosen = (least[starts] & _POSITION).astype(np.int64)
    begin = np.ones(len(starts), dtype=bool)
    begin[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(begin)
    low, chosen = starts[at], chosen[at]
    high = starts[np.append(at[1:], len(starts)) - 1]
    around = mix(hasher(low, high + length) + U64(0x632BE5AB) * (chosen - low).astype(U64)
                 + U64(0x85157AF5) * (high - low).astype(U64))
    return halves[chosen], around, row[low], low, high - low


def _slices(column: pa.Array, length: int):
    """Chunks of whole texts; a text beyond 8 MB in overlapping pieces."""
    for first, data, offsets in text_chunks(column):
        if len(data) <= _SLICE:
            yield first, data, offsets, 0
            continue
        for at in range(0, len(data) - length + 1, _SLICE):
            piece = data[at:at + _SLICE + length - 1]
            yield first, piece, np.array([0, len(piece)], dtype=np.int64), at


def _sample(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, mark = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
        parts = []
        for first, data, offsets, skipped in _slices(batch.column("text"), length):
            if len(data) < length:
                continue
            found = _chosen_runs(data, offsets, length)
            if found is None:
                continue
            rank, around, row, low, more = found
            parts.append((signed(rank), signed(around), doc[first + row],
                          mark[first + row], (low - offsets[row] + skipped).astype(np.int32),
                          more.astype(np.int32)))
        yield from _emit_runs(parts)


def _windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the open runs, ranked by both their halves."""
    half = length // 2
    for batch in batches:
        doc, mark = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
        runs = batch.column("runs")
        run_offsets = runs.offsets.to_numpy()
        flat = runs.values
        run_start = flat.field("start").to_numpy().astype(np.int64)
        run_more = flat.field("more").to_numpy().astype(np.int64)
        parts = []
        for first, data, offsets in text_chunks(batch.column("text")):
            if len(data) < length:
                continue
            rows = np.arange(first, first + len(offsets) - 1)
            per_row = run_offsets[rows + 1] - run_offsets[rows]
            picked = np.repeat(run_offsets[rows], per_row) + ranges(per_row)
            row = np.repeat(rows, per_row)
            sizes = run_more[picked] + 1
            start = np.repeat(run_start[picked], sizes) + ranges(sizes)
            row = np.repeat(row, sizes)
            at = start + offsets[row - first]
            hasher = SliceHasher(data)
            parts.append((signed(hasher(at, at + half)),
                          signed(hasher(at + half, at + length)),
                          doc[row], mark[row], start.astype(np.int32),
                          np.zeros(len(start), dtype=np.int32)))
        yield from _emit_runs(parts)


def _rerank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by rank and part, keep what is repeated (``open`` false)
    and the first of each kind under a rank with several kinds (``open`` true).
    ``varied`` says so of a rank that was split, whose kinds are apart."""
    for table in whole_groups(batches, ["rank", "part"]):
        rank, tail, doc, mark, start, more, settled, varied = (
            table[name].to_numpy() for name in
            ("rank", "tail", "doc", "mark", "start", "more", "settled", "varied"))
        alone = np.flatnonzero(settled)
        free = np.flatnonzero(~settled)
        order, first, several = _earliest(rank[free], tail[free], doc[free], mark[free], start[free])
        several |= varied[free][order]
        keep = np.concatenate([alone, free[order][~first], free[order][first & several]])
        is_open = np.zeros(len(keep), dtype=bool)
        is_open[len(keep) - int((first & several).sum()):] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep]) for x in (doc, mark, start, more)] + [pa.array(is_open)],
            names=["doc", "mark", "start", "more", "open"])


def _common_ranks(runs: DataFrame) -> DataFrame:
    """The commonest ranks with several second ranks, at most COMMON."""
    return (runs.where("not settled").groupBy("rank")
            .agg(F.count(F.lit(1)).alias("n"), F.min("tail").alias("least"), F.max("tail").alias("most"))
            .where("least < most").orderBy(F.desc("n"), "rank").limit(COMMON).select("rank"))


def _ranked(texts: DataFrame, runs_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rank the runs of ``texts``. What has several second ranks in a few of the
    documents has them in all, so a split rank needs no further look."""
    few = texts.where(F.pmod(F.xxhash64("doc", "mark"), F.lit(SAMPLED)) == 0)
    common = stored(_common_ranks(runs_of(few)), "common-ranks").withColumn("varied", F.lit(True))
    split = runs_of(texts).join(F.broadcast(common), "rank", "left").withColumn("varied", F.coalesce("varied", F.lit(False)))
    return (split.withColumn("part", F.when(F.col("varied"), F.col("tail")).otherwise(F.lit(0)))
            .repartition("rank", "part").sortWithinPartitions("rank", "part")
            .mapInArrow(_rerank, _FOUND))


def _per_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "more")).alias("runs"))


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        all_runs = batch.column("runs")
        kept, sizes, removed, spans, digests = [], [], [], [], []
        for i in range(batch.num_rows):
            data = texts[i].as_py() or b""
            sizes.append(len(data))
            gone, pieces, count = 0, data, 0
            runs = all_runs[i]
            if runs.is_valid and len(runs.values):
                start = runs.values.field("start").to_numpy().astype(np.int64)
                end = start + runs.values.field("more").to_numpy() + length
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.ones(len(start), dtype=bool)
                new[1:] = start[1:] > end[:-1]
                at = np.flatnonzero(new)
                low, high = start[at], end[np.append(at[1:], len(start)) - 1]
                gone, count = int((high - low).sum()), len(low)
                edges = [0, *np.stack([low, high], axis=1).ravel().tolist(), len(data)]
                pieces = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            removed.append(gone)
            spans.append(count)
            digests.append(hashlib.sha256(pieces).hexdigest())
            kept.append(texts[i].as_py() if not gone else pieces)
        names = [n for n in batch.schema.names if n not in ("text", "runs")]
        text = pa.array([None if k is None else k.decode("utf-8", "ignore") for k in kept], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in names]
            + [text, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
               pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            names=[*names, "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_passages(documents: DataFrame, length: int = 100, carry: list[str] | None = None) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that starts earlier.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``. Earlier means
    a smaller ``doc_id``, or an earlier start in the same document; strings
    never cross documents and are judged on the input. Returns doc_id, the columns
    named in ``carry``, the text that is left, ``n_bytes`` (before), ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept_sha256`` of the bytes left. A character cut in two is
    missing from the returned text, but its bytes count in the digest.

    A null text stays null and counts as empty. Rows that repeat an id are
    ordered by a hash of their text; rows equal in id and text are one document
    and get the same result. A missing id comes before all others. An empty
    table gives an empty result.
    """
    if length < 4 or length % 2:
        raise ValueError("length must be an even number of at least 4 bytes")
    texts = documents.select(document_key().alias("doc"), text_mark().alias("mark"), "text")
    found = stored(_ranked(texts, lambda t: t.mapInArrow(partial(_sample, length=length), _RUNS)), "repeat-runs")
    opened = _per_document(found.where("open")).join(
        texts, ["doc", "mark"])
    ends = stored(
        _ranked(opened.select("doc", "mark", "runs", "text"),
                lambda t: t.mapInArrow(partial(_windows, length=length), _RUNS)).where("not open"),
        "repeat-ends")
    runs = _per_document(found.where("not open").unionByName(ends))
    carried = documents.select("doc_id", *(carry or []))
    joined = (documents.select(*carried.columns, "text", document_key().alias("_doc"), text_mark().alias("_mark"))
              .join(runs.select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"), "runs"), ["_doc", "_mark"], "left")
              .drop("_doc", "_mark"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema)
    return joined.mapInArrow(
        partial(_cut, length=length),
        f"{fields}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

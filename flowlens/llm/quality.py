"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear chain ties a line's label to features of
the line and its neighbours and to the labels beside it. Forward and backward
sums give the chance that each line is good; its mean, weighted by length, is
the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.llm.bytescan import U64, SliceHasher, mix, text_chunks, word_bounds
from flowlens.llm.labelled import labelled_sample

#: Labelled documents used for training, at most.
SAMPLE = 6000


def _set(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=np.uint8)
    found[list(characters)] = 1
    return found


#: Kinds of bytes whose share in a line is a feature.
_KINDS = {
    "capitals": _set(bytes(range(65, 91))),
    "digits": _set(bytes(range(48, 58))),
    "symbols": _set(b"#*$%&|<>{}[]\\^~=_+/@"),
    "stops": _set(b".,;:"),
    "shouts": _set(b"!?"),
}
N_FEATURES = 3 * (len(_KINDS) + 6) + 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with a word, their lengths, and for each text the
    index of its first line."""
    starts, ends, _ = word_bounds(data, offsets)
    begin = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begin = begin[begin < len(data)]
    first = np.searchsorted(starts, begin)
    last = np.append(first[1:], len(starts))
    begin, finish = begin[last > first], np.append(begin[1:], len(data))[last > first]
    first, last = first[last > first], last[last > first]
    bounds = np.searchsorted(begin, offsets)
    if not len(begin):
        return np.zeros((0, N_FEATURES)), np.zeros(0), bounds
    size = (finish - begin).astype(float)

    def share(flags):
        total = np.zeros(len(flags) + 1)
        np.cumsum(flags, out=total[1:])
        return total

    columns = []
    for kind in _KINDS.values():
        total = share(kind[data])
        columns.append((total[finish] - total[begin]) / size)
    words = SliceHasher(data)(starts, ends)
    count = (last - first).astype(float)
    line = np.repeat(np.arange(len(first)), last - first)
    keys = mix(words + line.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    same = np.zeros(len(words), dtype=bool)
    same[1:] = words[1:] == words[:-1]
    for flags in (again, same):
        total = share(flags)
        columns.append((total[last] - total[first]) / count)
    letters = share(ends - starts)
    columns.append(np.minimum((letters[last] - letters[first]) / count, 30) / 10)
    columns.append(np.log1p(count) / 5)
    text = np.searchsorted(offsets, begin, side="right") - 1
    key = mix(SliceHasher(data)(begin, np.maximum(begin, ends[last - 1])) + text.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    copied = np.zeros(len(key))
    copied[order[1:]] = key[order[1:]] == key[order[:-1]]
    columns.append(copied)
    columns.append((count <= 3).astype(float))
    own = np.stack(columns, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    tied = text[1:] == text[:-1]
    before[1:][tied], after[:-1][tied] = own[:-1][tied], own[1:][tied]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size, bounds


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chains by falling length, and how many are longer than 0, 1, 2 ... lines."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    order = order[length[order] > 0]
    alive = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    return bounds[:-1][order], length[order], alive


def marginals(unary: np.ndarray, change: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of "good" for every line, and the expected label changes.

    ``unary`` is the log-odds of "good" by line, ``change[a, b]`` the weight of
    label b after a. All chains advance together, line by line.
    """
    first, length, alive = _chains(bounds)
    score = np.stack([np.zeros(len(unary)), unary], axis=1)
    forward, backward = score.copy(), np.zeros_like(score)
    for step in range(1, len(alive)):
        at = first[:alive[step]] + step
        before = forward[at - 1]
        for b in (0, 1):
            forward[at, b] += _add(before[:, 0] + change[0, b], before[:, 1] + change[1, b])
    for step in range(1, len(alive)):
        at = (first + length)[:alive[step]] - 1 - step
        after = backward[at + 1] + score[at + 1]
        for a in (0, 1):
            backward[at, a] = _add(after[:, 0] + change[a, 0], after[:, 1] + change[a, 1])
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(unary), dtype=bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pair = (forward[at - 1][:, :, None] + change + (score[at] + backward[at])[:, None, :]
            - _add(both[at, 0], both[at, 1])[:, None, None])
    return good, np.exp(np.minimum(pair, 0)).sum(axis=0)


@dataclass
class LineModel:
    """Weights of the features of a line, and of each label after another."""

    weights: np.ndarray
    change: np.ndarray
    prior: float

    def quality(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        x, size, bounds = line_features(data, offsets)
        good, _ = marginals(x @ self.weights, self.change, bounds)
        total = np.zeros((2, len(size) + 1))
        np.cumsum([good * size, size], axis=1, out=total[:, 1:])
        mass = total[:, bounds[1:]] - total[:, bounds[:-1]]
        return np.where(mass[1] > 0, np.clip(mass[0] / np.maximum(mass[1], 1), 0, 1), self.prior)


def fit_line_model(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 150) -> LineModel:
    """Fit the field to texts whose lines all carry the label of their text.

    Both classes weigh alike, and a long text weighs no more than a short one.
    """
    length = np.diff(bounds)
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    label = np.repeat(good, length).astype(float)
    weight = np.repeat(share / np.maximum(length, 1), length)
    spread = np.sqrt((features ** 2).mean(axis=0)) + 1e-3
    x = features / spread
    theta, moment, square = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        change = np.array([[theta[-1], 0.0], [0.0, theta[-1]]])
        found, pairs = marginals(x @ theta[:-1], change, bounds)
        stay = (max(0, len(x) - np.count_nonzero(length)) - pairs[0, 0] - pairs[1, 1]) / max(1, len(x))
        slope = np.append((weight * (label - found)) @ x, stay) - 1e-4 * theta
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        theta[-1] = min(theta[-1], 2.0)  # whole texts share a label here; lines of one text may still differ
    return LineModel(theta[:-1] / spread, np.array([[theta[-1], 0.0], [0.0, theta[-1]]]), float(good.mean()))


def _sampled_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            x, _, bounds = line_features(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, len(offsets) - 1),
                 pa.array([x[a:b].astype(np.float32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["label", "lines"])


def learn_quality(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> LineModel:
    """Fit to at most ``limit`` documents named in ``labels (doc_id, quality)``.

    Without any, every text scores one half."""
    sample = labelled_sample(documents, labels, "quality", limit).mapInArrow(
        _sampled_lines, "label int, lines binary").toArrow()
    lines = [np.frombuffer(x, dtype=np.float32).reshape(-1, N_FEATURES) for x in sample["lines"].to_pylist()]
    if not lines:
        return LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)), 0.5)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lines])]).astype(np.int64)
    return fit_line_model(np.concatenate(lines).astype(float), bounds, sample["label"].to_numpy() == 1)


def _score(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [n for n in batch.schema.names if n != "scored_text"]
        for first, data, offsets in text_chunks(batch.column("scored_text")):
            part = batch.slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(n) for n in names] + [pa.array(model.value.quality(data, offsets))],
                names=[*names, "quality_score"])


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``quality_score`` (0 to 1, higher is better) of every row.

    A text without a word, or a null, has no line to judge and gets the share
    of good documents seen in training. Each row is judged alone.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.selectExpr("doc_id", "text as scored_text").mapInArrow(
        partial(_score, model=shared), f"doc_id {id_type}, quality_score double")


def keep_good(documents: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The rows whose quality is at least ``least``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType().add("row", documents.schema).add("quality_score", "double")
    return (documents.select(F.struct("*").alias("row"), F.col("text").alias("scored_text"))
            .mapInArrow(partial(_score, model=shared), schema)
            .where(F.col("quality_score") >= least).select("row.*"))

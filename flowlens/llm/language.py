"""Language identification: first the family, then the language within it.

Letters are hashed as byte n-grams. A linear support vector machine per family
tells it from all others; within the chosen family, one machine for each pair
of languages votes. Close relatives are thus separated by weights that look at
nothing but their differences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.bytescan import LOWER, text_chunks
from flowlens.llm.labelled import labelled_sample

#: ISO 639-1 codes by family. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sd", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("fil", "id", "jv", "mg", "ms", "su", "tl"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

#: Cells that n-grams are hashed into.
CELLS = 1 << 13
#: Labelled documents used for training, at most.
SAMPLE = 4000
#: Documents of every language that are taken first, so that rare ones are learned.
EACH = 40
UNDETERMINED = "und"

_BREAK = np.ones(256, dtype=bool)
_BREAK[97:123] = False
_BREAK[128:] = False


def letters(data: np.ndarray) -> np.ndarray:
    """Lower-case Latin letters, other non-ASCII bytes as they are, and a space
    for everything else."""
    low = LOWER[data]
    after = np.zeros(len(low), dtype=bool)
    after[1:] = low[:-1] == 0xC3
    capital = after & (low >= 0x80) & (low <= 0x9E) & (low != 0x97)
    low[capital] += 0x20
    low[_BREAK[low]] = 32
    return low


def _cells(data: np.ndarray) -> list[np.ndarray]:
    """Cells of the 2-, 3- and 4-byte n-grams that begin at each byte."""
    low = letters(data).astype(np.uint32)
    found, value = [], low
    for size in (2, 3, 4):
        value = value[:len(low) - size + 1] * np.uint32(0x01000193) + low[size - 1:]
        found.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.int32))
    return found


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells used by each text and their shares of it, for training."""
    for batch in batches:
        kept, labels = [], batch.column("label")
        for first, data, offsets in text_chunks(batch.column("text")):
            for i in range(len(offsets) - 1):
                text = data[offsets[i]:offsets[i + 1]]
                counts = sum(np.bincount(c, minlength=CELLS) for c in _cells(text)) if len(text) > 3 else np.zeros(CELLS)
                used = np.flatnonzero(counts)
                kept.append((first + i, used.astype(np.uint16).tobytes(),
                             (counts[used] / max(1, counts.sum())).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [labels.take(pa.array([k for k, _, _ in kept], pa.int64())),
             pa.array([c for _, c, _ in kept], pa.binary()), pa.array([v for _, _, v in kept], pa.binary())],
            names=["label", "cells", "shares"])


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine (squared hinge
    loss, both classes weighted alike), by accelerated gradient descent."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = np.zeros(x.shape[1] + 1, dtype=np.float32)
    ahead, before = weights.copy(), weights
    rate = 1.0 / (2 * float((np.einsum("ij,ij->i", x, x) + 1) @ share) + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * share
        slope = np.append(-2 * (slack @ x), -2 * slack.sum()).astype(np.float32)
        slope[:-1] += penalty * ahead[:-1]
        weights = ahead - rate * slope
        ahead = weights + (step / (step + 3)) * (weights - before)
        before = weights
    return weights[:-1], float(weights[-1])


@dataclass
class LanguageModel:
    """Machines in the columns of ``weights``: families first, then pairs."""

    families: list[str]
    members: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean weight of each text's n-grams, by machine."""
        totals = np.zeros((len(offsets) - 1, len(self.offsets)))
        count = np.zeros(len(offsets) - 1)
        for size, cells in enumerate(_cells(data) if len(data) > 3 else [], start=2):
            ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
            count += ends - offsets[:-1]
            for machine in range(len(self.offsets)):
                sums = np.zeros(len(cells) + 1)
                np.cumsum(self.weights[machine][cells], out=sums[1:])
                low = np.minimum(offsets[:-1], len(cells))
                totals[:, machine] += sums[np.minimum(ends, len(cells))] - sums[low]
        return totals / np.maximum(count, 1)[:, None] + self.offsets

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = self.margins(data, offsets)
        rows = np.arange(len(margins))
        family = margins[:, :len(self.families)].argmax(axis=1)
        sure = 1 / (1 + np.exp(-2 * margins[rows, family]))
        language = np.empty(len(margins), dtype=object)
        for k, members in enumerate(self.members):
            mine = np.flatnonzero(family == k)
            votes = np.zeros((len(mine), len(members)))
            worst = np.full((len(mine), len(members)), np.inf)
            for column, (a, b) in enumerate(self.pairs, start=len(self.families)):
                if a in members and b in members:
                    margin = margins[mine, column]
                    for name, value in ((a, margin), (b, -margin)):
                        at = members.index(name)
                        votes[:, at] += (value > 0) + 1e-3 * np.tanh(value)
                        worst[:, at] = np.minimum(worst[:, at], value)
            best = votes.argmax(axis=1)
            language[mine] = np.array(members, dtype=object)[best]
            sure[mine] *= 1 / (1 + np.exp(-2 * worst[np.arange(len(mine)), best]))
        return language, sure


def fit_language_model(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most ``limit`` documents named in ``labels (doc_id, lang)``.

    None if there are none."""
    sample = labelled_sample(documents, labels, "lang", limit, EACH).mapInArrow(
        _vectors, "label string, cells binary, shares binary").toArrow()
    label = np.array(sample["label"].to_pylist(), dtype=object)
    scale = np.float32(30)
    x = np.zeros((len(label), CELLS), dtype=np.float32)
    for row, cells, shares in zip(x, sample["cells"], sample["shares"]):
        row[np.frombuffer(cells.as_py(), dtype=np.uint16)] = np.frombuffer(shares.as_py(), dtype=np.float32) * scale
    languages = sorted(set(label))
    if not languages:
        return None
    families = sorted({_FAMILY.get(code, code) for code in languages})
    members = [[c for c in languages if _FAMILY.get(c, c) == f] for f in families]
    machines = []
    for group in members:
        inside = np.isin(label, group)
        machines.append(fit_machine(x, inside) if len(families) > 1 else (np.zeros(CELLS, np.float32), 9.0))
    pairs = [pair for group in members for pair in combinations(group, 2)]
    for a, b in pairs:
        rows = (label == a) | (label == b)
        machines.append(fit_machine(x[rows], label[rows] == a))
    return LanguageModel(families, members, pairs, np.stack([w for w, _ in machines]) * scale,
                         np.array([b for _, b in machines]))


def _predict(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            language, score = model.value.predict(data, offsets)
            part = batch.slice(first, len(offsets) - 1)
            written = part.column("written").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.where(written, language, UNDETERMINED), pa.string()),
                 pa.array(np.where(written, score, 0.0))], names=["doc_id", "lang_pred", "score"])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row.

    ``score`` (0 to 1) is the belief in family and language. A null text or one
    without a letter is ``und`` with score 0, and so is every text without a
    model. Each row is judged alone.
    """
    if model is None:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return (documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written"))
            .mapInArrow(partial(_predict, model=shared), f"doc_id {id_type}, lang_pred string, score double"))

"""Toxicity of texts whose insults may be disguised.

Writers hide words behind digits and signs, stretched letters, or gaps between
letters. Such a spelling is treated as a noisy channel: every sign opens a few
letters in a lattice, extra signs and repeated letters may be dropped, and words
may end after any letter. The Viterbi path, under the words of the labelled texts
and a character model of the corpus for all others, restores the likeliest words.
Only words that look disguised are decoded, however long they are. The restored
words join the text's own words, and all are scored by how often labelled toxic
texts use them or words that begin alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.bytescan import LOWER, U64, SliceHasher, mix, text_chunks, word_bounds
from flowlens.llm.language import letters
from flowlens.llm.stored import stored

#: Letters that a sign may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Log-probabilities of the channel: a letter written as a sign, a sign that
#: stands for nothing, a letter written once more than needed.
SWAPPED, INSERTED, STRETCHED = -1.0, -4.0, -0.7
#: Log-probability that a word is not in the vocabulary.
UNKNOWN = -4.0
#: Longest word of the vocabulary, in bytes. Longer ones are spelled by the
#: character model, like all words that the vocabulary lacks.
LONGEST_KNOWN = 24
#: Longest disguised spelling whose reading is remembered, in bytes.
REMEMBERED = 64
#: Words in the vocabulary, at most: the commonest of all labelled texts. The
#: character model spells the others.
KNOWN_WORDS = 1 << 17
#: Words and beginnings of words are hashed into this many cells.
CELLS = 1 << 21
_BEGINNINGS = (4, 5, 6)
#: A cell starts out as if this many texts of the average kind held it.
DOUBT = 5
#: Cells of a text that count towards its score.
STRONGEST = 5

_SYMBOLS = 28  # 0: outside a word; 1 to 26: a to z; 27: any other letter
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27
_NO_LETTER = _SYMBOL == 0
_LETTER = ~_NO_LETTER
_OPENING = np.zeros(256, dtype=bool)
_OPENING[list(b"$@0134578")] = True


def _count_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS ** 3, dtype=np.int64)
    for batch in batches:
        for _, data, _ in text_chunks(batch.column("text")):
            s = _SYMBOL[LOWER[data]]
            counts += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=_SYMBOLS ** 3)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, from all texts.

    The counts come from the whole corpus; their number is fixed.
    """
    cells = (documents.select("text").mapInArrow(_count_letters, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(_SYMBOLS ** 3)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    pairs = counts.sum(axis=0) + 0.5
    pairs /= pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * pairs) / (counts.sum(axis=2, keepdims=True) + 5))


@dataclass
class Vocabulary:
    """Log-probabilities of words, and all beginnings of these words."""

    words: dict[str, float] = field(default_factory=dict)
    beginnings: set[str] = field(default_factory=set)

    @classmethod
    def of(cls, table: pa.Table) -> Vocabulary:
        counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
        total = sum(counts.values())
        return cls({word: math.log(n / total) for word, n in counts.items()},
                   {word[:size] for word in counts for size in range(1, len(word) + 1)})


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            low = letters(data)
            for a, b in zip(offsets[:-1], offsets[1:]):
                counts.update(w for w in low[a:b].tobytes().split() if len(w) <= LONGEST_KNOWN)
    yield pa.RecordBatch.from_arrays(
        [pa.array([w.decode("utf-8", "ignore") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
        names=["word", "n"])


def word_counts(texts: DataFrame) -> pa.Table:
    """The commonest words of all texts, and how often they occur."""
    return (texts.select("text").mapInArrow(_count_words, "word string, n long").where("word != ''")
             .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow())


def restore(word: str, model: np.ndarray, known: Vocabulary = Vocabulary()) -> str:
    """The likeliest spelling of disguised lower-case text, with spaces between
    words.

    A state is the beginning of a known word, or the last two letters of an
    unknown one; between words it is empty. Each character extends it by one of
    its readings, or is dropped as a stray sign or a stretched letter. A path is
    a chain of letters, so the work grows with the length of the text alone.
    """
    chance = model.item
    states: dict = {"": (0.0, None)}
    for character in word:
        plain = "a" <= character <= "z" or ord(character) > 127
        readings = character if plain else READINGS.get(character, "")
        following: dict = {}
        for state, (score, path) in states.items():
            options = []
            for letter in readings:
                symbol = ord(letter) - 96 if letter <= "z" else 27
                value, spelled = score + (0 if plain else SWAPPED), (path, letter)
                if isinstance(state, str):
                    if state + letter in known.beginnings:
                        options.append((state + letter, value, spelled))
                    if not state:
                        options.append(((0, symbol), value + UNKNOWN + chance(0, 0, symbol), spelled))
                else:
                    options.append(((state[1], symbol), value + chance(*state, symbol), spelled))
            if not plain:
                options.append((state, score + INSERTED, path))
            elif path and path[1] == character:
                options.append((state, score + STRETCHED, path))
            for after, value, spelled in options:
                if after not in following or following[after][0] < value:
                    following[after] = value, spelled
        best = following.get("", (-math.inf, None))
        for state, (score, path) in following.items():
            if isinstance(state, tuple):
                score += chance(*state, 0)
            elif state in known.words:
                score += known.words[state]
            else:
                continue
            if score > best[0]:
                best = score, (path, " ")
        following[""] = best
        states = following
    path, spelled = states[""][1], []
    while path:
        path, letter = path
        spelled.append(letter)
    return "".join(reversed(spelled)).strip()


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Text number and spelling of all words that look disguised: letters with
    signs between them or a sign for the first, a letter three times in a row,
    or four and more single letters and signs with gaps."""
    low = LOWER[data]
    starts, ends, bounds = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.int64), []
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    letter = _LETTER[low]
    where = np.flatnonzero(letter)
    seen = np.searchsorted(where, starts), np.searchsorted(where, ends)
    some = seen[1] - seen[0] >= 2
    first = where[np.minimum(seen[0], max(0, len(where) - 1))] if len(where) else starts
    last = where[np.maximum(seen[1] - 1, 0)] if len(where) else starts
    mixed = last - first + 1 > seen[1] - seen[0]
    opening = _OPENING[low[starts]] & (first == starts + 1)
    triple = np.zeros(len(data) + 1, dtype=np.int64)
    if len(data) > 2:
        np.cumsum(letter[2:] & (low[2:] < 128) & (low[2:] == low[1:-1]) & (low[2:] == low[:-2]), out=triple[3:])
    stretched = triple[ends] > triple[np.minimum(starts + 2, len(data))]
    odd = np.flatnonzero(some & (mixed | opening | stretched))
    found = [(int(text[i]), low[starts[i]:last[i] + 1].tobytes()) for i in odd]
    single = np.flatnonzero((ends - starts == 1) & (low[starts] < 128))
    new = np.ones(len(single), dtype=bool)
    new[1:] = (np.diff(single) > 1) | (np.diff(text[single]) > 0)
    run = np.flatnonzero(new)
    run_end = np.append(run[1:], len(single))[:len(run)]
    spelled = np.concatenate([[0], np.cumsum(letter[starts[single]])])
    for k in np.flatnonzero((run_end - run >= 4) & (spelled[run_end] - spelled[run] >= 2)):
        of = single[run[k]:run_end[k]]
        found.append((int(text[of[0]]), low[starts[of]].tobytes()))
    return np.array([t for t, _ in found], dtype=np.int64), [w for _, w in found]


def _word_cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all words and their beginnings, with the number of the text."""
    low = letters(data)
    starts, ends, bounds = word_bounds(low, offsets, _NO_LETTER)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hasher = SliceHasher(low)
    cells, rows = [], []
    for size in (0, *_BEGINNINGS):
        long = ends - starts >= max(size, 3)
        at = starts[long]
        keys = hasher(at, at + size if size else ends[long])
        cells.append((mix(keys + U64(size)) >> U64(43)).astype(np.int64))
        rows.append(text[long])
    return np.concatenate(cells), np.concatenate(rows)


@dataclass
class Speller:
    """What is needed to restore disguised words. The vocabulary is unfolded
    where it is used, so that it travels as a small table."""

    letters: np.ndarray
    counts: pa.Table

    @cached_property
    def known(self) -> Vocabulary:
        return Vocabulary.of(self.counts)


def _all_cells(data: np.ndarray, offsets: np.ndarray, speller: Speller, seen: dict[bytes, str]):
    """Cells of a text's own and its restored words."""
    cells, rows = _word_cells(data, offsets)
    text, words = disguised(data, offsets)
    if words:
        if len(seen) > 100_000:
            seen.clear()
        restored = {w: seen[w] if w in seen else restore(w.decode("utf-8", "ignore"), speller.letters, speller.known)
                    for w in set(words)}
        seen.update((w, spelling) for w, spelling in restored.items() if len(w) <= REMEMBERED)
        order = np.argsort(text, kind="stable")
        spelled = [restored[words[i]].encode() for i in order]
        ends = np.concatenate([[0], np.cumsum([len(w) for w in spelled])]).astype(np.int64)
        more, at = _word_cells(np.frombuffer(b"".join(spelled), dtype=np.uint8), ends)
        cells, rows = np.concatenate([cells, more]), np.concatenate([rows, text[order][at]])
    return cells, rows


@dataclass
class ToxicityModel:
    """``evidence`` by cell, and the weights of a text's strongest cells."""

    speller: Speller
    evidence: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, data: np.ndarray, offsets: np.ndarray, seen: dict[bytes, str]) -> np.ndarray:
        cells, rows = _all_cells(data, offsets, self.speller, seen)
        value = self.evidence[cells]
        strong = value > 0
        x = strongest(cells[strong], rows[strong], value[strong], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.offset, -30, 30)))


def strongest(cells: np.ndarray, rows: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """The STRONGEST largest values of distinct cells of each text."""
    _, one = np.unique(rows * CELLS + cells, return_index=True)
    rows, value = rows[one], value[one]
    order = np.lexsort((-value, rows))
    rows, value = rows[order], value[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
    found = np.zeros((texts, STRONGEST))
    top = rank < STRONGEST
    found[rows[top], rank[top]] = value[top]
    return found


def _text_cells(batches: Iterable[pa.RecordBatch], speller) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct cells of the texts, the number of the text of each, and all labels."""
    seen: dict[bytes, str] = {}
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_chunks(batch.column("text")):
            cells, rows = _all_cells(data, offsets, speller.value, seen)
            keys = np.unique(rows * CELLS + cells)
            yield keys % CELLS, keys // CELLS, toxic[first:first + len(offsets) - 1]


def _count_cells(batches: Iterable[pa.RecordBatch], speller) -> Iterator[pa.RecordBatch]:
    holding, bad = np.zeros(CELLS, dtype=np.int64), np.zeros(CELLS, dtype=np.int64)
    for cells, rows, toxic in _text_cells(batches, speller):
        np.add.at(holding, cells, 1)
        np.add.at(bad, cells[toxic[rows]], 1)
    used = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holding[used]), pa.array(bad[used])], names=["cell", "holding", "bad"])


@dataclass
class CellCounts:
    """How many texts and how many toxic ones hold each cell, and the overall share
    of toxic texts."""

    holding: np.ndarray
    bad: np.ndarray
    share: float

    def evidence(self, cells=slice(None), own: np.ndarray | int = 0, texts: int = 0) -> np.ndarray:
        """The share of toxic texts among those that hold a cell, as log-odds, drawn
        towards the overall share where texts are few. ``texts`` of them, with the
        label ``own``, are left out."""
        rate = (self.bad[cells] - own + DOUBT * self.share) / (self.holding[cells] - texts + DOUBT)
        return np.maximum(np.log(rate / (1 - rate)) - math.log(self.share / (1 - self.share)), 0)


def _strongest_values(batches: Iterable[pa.RecordBatch], speller, counts) -> Iterator[pa.RecordBatch]:
    for cells, rows, toxic in _text_cells(batches, speller):
        value = counts.value.evidence(cells, toxic[rows], 1)
        strong = value > 0
        x = strongest(cells[strong], rows[strong], value[strong], len(toxic))
        yield pa.RecordBatch.from_arrays([pa.array(toxic), *[pa.array(np.ascontiguousarray(c)) for c in x.T]],
                                         names=["toxic", *[f"x{i}" for i in range(STRONGEST)]])


def _slopes(batches: Iterable[pa.RecordBatch], theta: np.ndarray, weights: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    """Sums for a Newton step: the slope, then the rows of the second derivative."""
    total = np.zeros((len(theta) + 1, len(theta)))
    for batch in batches:
        toxic, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        wide = np.column_stack([*x, np.ones(len(toxic))])
        weight = np.where(toxic, *weights)
        chance = 1 / (1 + np.exp(-np.clip(wide @ theta, -30, 30)))
        total[0] += wide.T @ (weight * (toxic - chance))
        total[1:] += (wide * (weight * chance * (1 - chance))[:, None]).T @ wide
    yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["sums"])


def _weigh(values: DataFrame, weights: tuple[float, float]) -> np.ndarray:
    """Logistic regression of ``toxic`` on the strongest values of all texts."""
    theta = np.zeros(STRONGEST + 1)
    for _ in range(50):
        parts = values.mapInArrow(partial(_slopes, theta=theta, weights=weights), "sums array<double>").collect()
        slope, *bend = np.sum([p["sums"] for p in parts], axis=0).reshape(-1, len(theta))
        step = np.linalg.solve(np.array(bend) + 1e-3 * np.eye(len(theta)), slope - 1e-3 * theta)
        theta = theta + step
        if abs(step).max() < 1e-9:
            break
    return theta


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of every different labelled text. Copies count once,
    with the label that most of them have.

    Copies are found by digest, so whole texts are shuffled once.
    """
    known = (labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).cast("int").alias("label"))
             .dropDuplicates(["doc_id"]))
    marked = documents.where("text is not null").select("doc_id", "text", F.unhex(F.md5("text")).alias("mark"))
    chosen = (marked.select("doc_id", "mark").join(known, "doc_id").groupBy("mark")
              .agg(F.min("doc_id").alias("doc_id"), (F.avg("label") >= 0.5).alias("toxic")))
    return (marked.join(chosen.hint("merge"), ["doc_id", "mark"]).groupBy("doc_id", "mark")
            .agg(F.first("text").alias("text"), F.first("toxic").alias("toxic")).select("text", "toxic"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, corpus: DataFrame) -> ToxicityModel:
    """Fit to all documents named in ``labels (doc_id, toxic)``; the character model
    counts every text of ``corpus``.

    Cells are counted in all labelled texts. Then the strongest values of every text
    are weighed, with its own label left out. Without labelled documents no text is
    known to be toxic, and all score near 0.
    """
    spark = documents.sparkSession
    known = stored(labelled_texts(documents, labels), "toxicity-labelled")
    texts, toxic = known.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    if not texts:
        known, texts = spark.createDataFrame([("", False)], known.schema), 1
    speller = Speller(character_model(corpus), word_counts(known))
    shared = spark.sparkContext.broadcast(speller)
    cells = (known.mapInArrow(partial(_count_cells, speller=shared), "cell long, holding long, bad long")
             .groupBy("cell").agg(F.sum("holding").alias("holding"), F.sum("bad").alias("bad")).toArrow())
    counts = CellCounts(np.zeros(CELLS), np.zeros(CELLS), (toxic + 0.5) / (texts + 1))
    for name in ("holding", "bad"):
        getattr(counts, name)[cells["cell"].to_numpy()] = cells[name].to_numpy()
    values = stored(known.mapInArrow(partial(_strongest_values, speller=shared, counts=spark.sparkContext.broadcast(counts)),
                                     "toxic boolean, " + ", ".join(f"x{i} double" for i in range(STRONGEST))), "toxicity-values")
    theta = _weigh(values, (0.5 / max(1, toxic), 0.5 / max(1, texts - toxic)))
    return ToxicityModel(speller, counts.evidence().astype(np.float32), theta[:-1], float(theta[-1]))


def _score(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    seen: dict[bytes, str] = {}
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(offsets) - 1),
                 pa.array(model.value.score(data, offsets, seen))], names=["doc_id", "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row.

    Whole texts are read. A null or empty text has no evidence and gets the
    lowest score a text can have. Each row is judged alone.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(partial(_score, model=shared), f"doc_id {id_type}, score double")

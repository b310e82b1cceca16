"""Quality rules on how much of a text repeats itself.

Word n-grams of several lengths are hashed for a whole batch at once. An n-gram
that occurs again in its text marks the characters of its words; the share of
marked characters says how much of the text is repetition, whether the repeated
unit is a phrase, a long passage or a whole line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.bytescan import U64, SliceHasher, mix, ngram_hashes, text_chunks, word_bounds

#: Length of n-grams in words, and the largest share of a text's word
#: characters that may lie in n-grams of that length occurring more than once.
#: Short phrases recur in any prose, long ones hardly.
LARGEST_SHARE = {2: 0.80, 3: 0.60, 5: 0.40, 10: 0.35}
#: The same for lines that occur more than once; counts every copy but the first.
LARGEST_LINE_SHARE = 0.35

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "repeated_share array<double>, dup_line_share double, base_failed boolean, kept boolean")


def _seen_twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it is a
    later occurrence."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    twice, later = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later


def _covered(words: np.ndarray, text: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Words inside an n-gram of ``size`` words that occurs twice in its text."""
    inside = np.zeros(len(words), dtype=bool)
    if len(words) < size:
        return inside
    grams = np.flatnonzero(np.arange(size, len(words) + 1) <= last[:len(words) - size + 1])
    keys = mix(ngram_hashes(words, size)[grams] + text[grams].astype(U64) * U64(0x9E3779B97F4A7C15))
    starts = grams[_seen_twice(keys)[0]]
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
    return np.cumsum(change)[:-1] > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    starts, ends, bounds = word_bounds(data, offsets)
    hasher = SliceHasher(data)
    words = hasher(starts, ends)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    last = np.repeat(bounds[1:], np.diff(bounds))
    # Code points are the bytes that do not continue another.
    points = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    n_words, word_chars = np.diff(bounds), _sums(chars, bounds)
    some = np.maximum(word_chars, 1)

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 10) if len(line_start) else line_end[:0]
    first_word = np.searchsorted(starts, line_start)
    end_word = np.searchsorted(starts, line_end)
    written = end_word > first_word
    line_start, line_end = line_start[written], line_end[written]
    line_text = np.searchsorted(offsets, line_start, side="right") - 1
    again = _seen_twice(mix(hasher(line_start, line_end) + line_text.astype(U64) * U64(0x9E3779B97F4A7C15)))[1]
    line_chars = points[line_end] - points[line_start]

    repeated = _sums(_covered(words, text, last, WINDOW), bounds)
    shares = np.stack([_sums(np.where(_covered(words, text, last, n), chars, 0), bounds) / some
                       for n in LARGEST_SHARE], axis=1)
    all_lines = np.bincount(line_text, weights=line_chars, minlength=texts)
    line_share = np.bincount(line_text, weights=line_chars * again, minlength=texts) / np.maximum(all_lines, 1)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text, weights=again, minlength=texts).astype(np.int64),
        "n_repeat_words": repeated, "repeated_share": shares, "dup_line_share": line_share,
        "base_failed": failed,
        "kept": ~failed & (shares <= np.array(list(LARGEST_SHARE.values()))).all(axis=1)
        & (line_share <= LARGEST_LINE_SHARE)}


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [n for n in batch.schema.names if n != "text"]
        for first, data, offsets in text_chunks(batch.column("text")):
            found = _measure(data, offsets)
            shares = found["repeated_share"]
            found["repeated_share"] = pa.ListArray.from_arrays(
                np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32), pa.array(shares.ravel()))
            part = batch.slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(n) for n in names] + [v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()],
                names=names + list(found))


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Measure repetition in every text and apply the rules.

    Returns doc_id and, for words that are runs of bytes other than ASCII white
    space: ``n_words``; ``word_chars``, the characters in them; ``n_symbols``,
    the characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words in windows of 8 found twice;
    ``repeated_share`` by n-gram length and ``dup_line_share``. ``base_failed``
    marks texts of under 20 words or with over 30% repeated words; ``kept`` is
    false for these and for texts whose shares exceed the limits above.

    A null or empty text has no words, so it is not kept. Each row is measured
    alone: repeated rows give equal results, an empty table an empty one.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_measure_batches, f"doc_id {id_type}, {_MEASURES}")

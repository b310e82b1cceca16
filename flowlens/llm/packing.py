"""Packing token sequences of a fixed length without shuffling documents.

The documents of a partition form one stream of tokens. Dynamic programming
chooses where to cut it: a cut costs the padding it leaves plus a penalty for
what it breaks, nothing at the end of a document, little at the end of a
sentence, more inside one. The best start of a window ending at a given place
is the least value in a sliding range, which a monotone queue keeps at hand, so
the work grows with the number of places and not with the window.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from flowlens.llm.tokens import ByteLevel, load_vocabulary

#: Cost of a cut, as the share of a sequence that could be padding instead.
SENTENCE_CUT, WORD_CUT = 0.002, 0.02
#: A place to cut is offered at least every so many tokens.
STRIDE = 128
#: Tokens cut at once.
BLOCK = 1 << 19

END_OF_TEXT = "<|endoftext|>"
_PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def sentence_ends(vocabulary: ByteLevel) -> np.ndarray:
    """Which ids end a sentence or a line."""
    line_feed = chr(vocabulary.written[10])
    return np.array([line_feed in token or token.rstrip("\"')")[-1:] in (".", "!", "?") for token in vocabulary.tokens])


def tokenize(text: str, vocabulary: ByteLevel) -> np.ndarray:
    """Ids of a text; the end-of-text mark in a text is one special token."""
    first, *others = text.split(END_OF_TEXT)
    parts = [vocabulary.ids(first)]
    for part in others:
        parts += [[vocabulary.library.token_to_id(END_OF_TEXT)], vocabulary.ids(part)]
    return np.concatenate(parts)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """Indices into ``places`` where windows end, at the least total cost.

    ``places`` ascends from 0 with steps of at most ``capacity``.
    """
    at, penalty = places.tolist(), penalties.tolist()
    cost, origin = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - capacity:
            queue.popleft()
        value, i = queue[0]
        cost[j] = value + capacity - at[j] + penalty[j]
        origin[j] = i
        value = cost[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = origin[j]
    return cuts[::-1]


class _Stream:
    """The tokens of a partition that are not yet in a sequence."""

    def __init__(self, capacity: int, ends: np.ndarray, first_sequence: int):
        self.capacity, self.ends, self.sequence = capacity, ends, first_sequence
        self.docs: list[tuple[object, int, int]] = []  # id, tokens already placed, tokens in all
        self.tokens: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id, tokens: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(tokens)))
        self.tokens.append(tokens)
        self.size += len(tokens)

    def _places(self, tokens: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sentence = np.flatnonzero(self.ends[np.minimum(tokens, len(self.ends) - 1)]) + 1
        inside = np.arange(0, len(tokens), min(STRIDE, max(1, self.capacity // 16)))[1:]
        places = np.unique(np.concatenate([[0], sentence, inside, doc_ends]))
        penalties = np.full(len(places), WORD_CUT * self.capacity)
        penalties[np.searchsorted(places, sentence)] = SENTENCE_CUT * self.capacity
        penalties[np.searchsorted(places, doc_ends)] = 0.0
        return places, penalties

    def cut(self, last: bool) -> pa.RecordBatch:
        """Place all tokens, or all but those of the last window."""
        tokens = np.concatenate(self.tokens)
        length = np.array([total - placed for _, placed, total in self.docs])
        doc_ends = np.cumsum(length)
        places, penalties = self._places(tokens, doc_ends)
        cuts = places[choose_cuts(places, penalties, self.capacity)]
        if last:
            # A sequence as long as a power of two needs no padding.
            at, end = (int(cuts[-2]) if len(cuts) > 1 else 0), int(cuts[-1])
            cuts = cuts[:-1]
            while at < end:
                at += 1 << ((end - at).bit_length() - 1)
                cuts = np.append(cuts, at)
        else:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        edges = np.unique(np.concatenate([[0], cuts, doc_ends[doc_ends < done]]))
        low, high = edges[:-1], edges[1:]
        doc = np.searchsorted(doc_ends, low, side="right")
        window = np.searchsorted(cuts, low, side="right")
        window_start = np.append(0, cuts)[window]
        placed = np.array([p for _, p, _ in self.docs]) - (doc_ends - length)
        raw = tokens.astype("<u4")
        batch = pa.RecordBatch.from_arrays(
            [pa.array([self.docs[d][0] for d in doc]), pa.array(low + placed[doc]), pa.array(high - low),
             pa.array(np.array([t for _, _, t in self.docs])[doc]), pa.array(self.sequence + window),
             pa.array(low - window_start), pa.array([raw[a:b].tobytes() for a, b in zip(low, high)], pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(cuts)
        open_doc = int(np.searchsorted(doc_ends, done, side="right"))
        rest = self.docs[open_doc:]
        if rest:
            doc_id, before, total = rest[0]
            rest[0] = doc_id, int(done + placed[open_doc]), total
        self.docs, self.tokens, self.size = rest, [tokens[done:]], len(tokens) - done
        return batch


def _pack(batches: Iterable[pa.RecordBatch], vocabulary_file: str, capacity: int, end_id: int,
          id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(vocabulary_file)
    stream = _Stream(capacity, sentence_ends(vocabulary), TaskContext.get().partitionId() << 36)

    def typed(batch):
        return batch.set_column(0, "doc_id", batch.column(0).cast(id_type))

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            stream.add(doc_id, np.append(tokenize(text.as_py() or "", vocabulary), end_id).astype(np.int64))
            if stream.size >= BLOCK:
                yield typed(stream.cut(last=False))
    if stream.size:
        yield typed(stream.cut(last=True))


def pack_sequences(documents: DataFrame, vocabulary_file: str | None = None, capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Cut all documents, in their stored order, into sequences of ``capacity``.

    ``vocabulary_file`` holds a byte-level vocabulary; it defaults to
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR and must be
    readable on every executor. Each document's ids are followed by ``end_id``.

    Returns one row per piece of a document: doc_id, ``start`` (its document's
    ids before it), ``length``, ``doc_tokens`` (all ids of the document),
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian
    unsigned 32-bit numbers. Sequences have no gaps and are full but for a few
    tokens. The rest of a partition is cut into lengths that are powers of two.

    A null or empty text is just ``end_id``. Repeated rows are packed like any
    others. An empty table gives an empty result.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    field = documents.schema["doc_id"].dataType
    return documents.select("doc_id", "text").mapInArrow(
        partial(_pack, vocabulary_file=vocabulary_file, capacity=capacity, end_id=end_id, id_type=to_arrow_type(field)),
        f"doc_id {field.simpleString()}, {_PIECES}")

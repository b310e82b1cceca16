"""Token alignment against a plain walk over the bytes of each text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from flowlens.llm.alignment import align_tokens, merge_pieces, overlaps

FOLDER = os.environ.get("TOKENIZER_DIR")
TEXTS = ["The cat sat on the mat.", "the cat, the cat", "naïve café\n\n  zwei Häuser", "日本語 text", "a", " ", "\n",
         "x" * 300, "1234567 + 89 = ?", "<|endoftext|> is plain <s> text", "the cat sat on the mat.", None, "",
         "holds ▁ itself", "word " * 5000, "\t \t", "𝔘nicode 😀"]


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_find_all_overlaps(work):
    random = np.random.default_rng(work)
    for _ in range(50):
        size = int(random.integers(1, 40))
        a, b = (np.append(np.flatnonzero(random.random(size) < 0.4), size) for _ in range(2))
        i, j = merge_pieces(a, b, work)
        assert i[-1] == len(a) and j[-1] == len(b)
        assert (np.diff(i + j) <= work).all()
        expected = [(x, y) for x in range(len(a)) for y in range(len(b))
                    if max(a[x - 1] if x else -1, b[y - 1] if y else -1) < min(a[x], b[y])]
        place_a, place_b, closes = overlaps(a, b, work)
        assert list(zip(place_a, place_b)) == expected
        assert [bool(c) for c in closes] == [a[x] == b[y] for x, y in expected]


def _plain(texts):
    """Tokens by byte, one text at a time."""
    first = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    rows = []
    for text in texts:
        if not text or "▁" in text:
            rows.append(None)
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        if b"".join(spelled) != (" " + text).encode():
            rows.append(None)
            continue
        in_a = [k for k, token in enumerate(a.tokens) for _ in token]  # one character for each byte
        in_b = [k for k, piece in enumerate(spelled) for _ in piece]
        links = sorted(set(zip(in_a, in_b)))
        groups, group = [], ([], [])
        for at in range(len(in_a)):
            last_a = at + 1 == len(in_a) or in_a[at + 1] != in_a[at]
            last_b = at + 1 == len(in_b) or in_b[at + 1] != in_b[at]
            group[0].extend([a.ids[in_a[at]]] * last_a)
            group[1].extend([b[in_b[at]]] * last_b)
            if last_a and last_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        rows.append((len(a.ids), len(b), groups, [(a.ids[x], b[y]) for x, y in links]))
    counts = Counter(pair for row in rows if row for pair in row[3])
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (row[0], row[1], len(row[2]), len(row[3]), sum(counts[p] == best[p[1]] for p in row[3]),
             sum(counts[p] for p in row[3]), hashlib.sha256(";".join(row[2]).encode()).hexdigest()) for row in rows]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_equals_a_walk_over_the_bytes(spark):
    table = spark.createDataFrame([(k, text, "other") for k, text in enumerate(TEXTS)],
                                  "doc_id long, text string, n_a string").repartition(3)
    aligned, totals = align_tokens(table)
    found = {row.doc_id: tuple(row)[1:] for row in aligned.collect()}
    assert [found[k] for k in range(len(TEXTS))] == _plain(TEXTS)
    assert totals.groupBy("a", "b").count().where("count > 1").isEmpty()


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert align_tokens(spark.createDataFrame([], schema))[0].isEmpty()
    rows = align_tokens(spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], schema))[0].collect()
    assert sorted(row.n_links for row in rows) == [0, 2, 2]

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowlens.llm.packing import choose_cuts, pack_sequences


def test_cuts_cost_as_little_as_any_other_choice():
    rng = random.Random(3)
    for _ in range(60):
        steps = [rng.randrange(1, 9) for _ in range(rng.randrange(1, 14))]
        places = np.concatenate([[0], np.cumsum(steps)])
        penalties = np.array([rng.choice([0, 2, 5]) for _ in places], dtype=float)

        def cost(cuts):
            low, total = 0, 0
            for j in cuts:
                if places[j] - places[low] > 10:
                    return float("inf")
                total += 10 - (places[j] - places[low]) + penalties[j]
                low = j
            return total

        last = len(places) - 1
        every = ([j for j in range(1, last) if mask >> (j - 1) & 1] + [last] for mask in range(1 << (last - 1)))
        assert cost(choose_cuts(places, penalties, 10)) == min(map(cost, every))


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_rebuild_every_document_without_gaps(spark, capacity):
    # Texts made up for the test.
    rng = random.Random(9)
    texts = [None, "", "a", "No end<|endoftext|> here", "x" * 5000, " " * 2_000_000 + "a", "\n" * 1_000_000,
             "<|endoftext|>", "é ñ 漢字. " * 900, "One. Two! Three?\n" * 40]
    texts += [" ".join(rng.choice(["the", "Oak.", "runs", "été", "42"]) for _ in range(rng.randrange(400)))
              for _ in range(80)]
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pack_sequences(df.repartition(3), capacity=capacity).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids, at = [], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.length == len(r.ids) // 4
            ids += np.frombuffer(r.ids, "<u4").tolist()
            at += r.length
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 1] and r.doc_tokens == at
    padding = total = 0
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
        total += at
        padding += 0 if at & (at - 1) == 0 else capacity - at
    assert padding < 0.05 * total
    assert pack_sequences(df.limit(0)).count() == 0

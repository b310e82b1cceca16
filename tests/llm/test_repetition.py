"""The measures of repetition against plain loops over words and lines."""

import random
import re

from flowlens.llm.repetition import LARGEST_LINE_SHARE, LARGEST_SHARE, repetition_rules

SCHEMA = "doc_id long, text string"


def covered(words, size):
    """Numbers of the words in runs of ``size`` words that occur twice."""
    grams = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    return {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(size)}


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    chars = sum(map(len, words))
    again = [i for i, line in enumerate(lines) if line in lines[:i]]
    repeated = len(covered(words, 8))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    shares = [sum(len(words[i]) for i in covered(words, n)) / max(chars, 1) for n in LARGEST_SHARE]
    line_share = sum(len(lines[i]) for i in again) / max(sum(map(len, lines)), 1)
    kept = (not failed and all(s <= most for s, most in zip(shares, LARGEST_SHARE.values()))
            and line_share <= LARGEST_LINE_SHARE)
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(again), repeated, failed, kept)


def test_matches_plain_loops(spark):
    # Random texts made up for the test, from few and from many words.
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "one", "a\n\na\n a\na\r\n", "x " * 50, "é# ü* <b> & |\n" * 9, "no break  wide"]
    for k in range(250):
        few = [f"{rng.choice('abcdé#%')}{i}" for i in range(rng.choice([3, 12, 60, 400]))]
        lines = [" ".join(rng.choice(few) for _ in range(rng.randrange(0, 14))) for _ in range(rng.randrange(1, 14))]
        lines += rng.choices(lines, k=rng.randrange(0, 5))
        texts.append(rng.choice(["\n", "\n\n", "\r\n"]).join(lines))
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept)
             for r in repetition_rules(df).collect()}
    assert found == {i: by_hand(t) for i, t in enumerate(texts)}
    assert {v[-1] for v in found.values()} == {True, False}

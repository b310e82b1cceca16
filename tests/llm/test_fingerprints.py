"""Fingerprint groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from flowlens.llm import fingerprints
from flowlens.llm.fingerprints import fingerprint_components, fingerprint_links, strip_masks
from flowlens.llm.graph import components


def _plain_fingerprint(text, words):
    found = [w.translate({k: k + 32 for k in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not found:
        return 0
    grams = [found[k:k + words] for k in range(len(found) - words + 1)] or [found]
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_groups(prints, distance):
    """Least id reachable from every id of ``{id: fingerprint}``."""
    group = {}
    for start in sorted(prints):
        if start not in group:
            waiting = [start]
            group[start] = start
            while waiting:
                at = waiting.pop()
                near = [k for k in prints if k not in group and (prints[k] ^ prints[at]).bit_count() <= distance]
                group.update(dict.fromkeys(near, start))
                waiting.extend(near)
    return group


def test_equals_a_comparison_of_all_pairs(spark):
    random.seed(4)
    vocabulary = [f"w{k}" for k in range(500)] + ["ÄRGER", "Über", "NASA"]
    texts = [None, "", " \t\n", "one", "ONE", "One two three", "a b c d", "a\x0bb\x0cc\rd", "\xa0 x"]
    for _ in range(25):
        base = random.choices(vocabulary, k=random.randint(3, 400))
        texts.append(" ".join(base))
        for _ in range(random.randint(0, 6)):
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts.append("  ".join(copy))
    ids = random.sample(range(10_000), len(texts))
    rows = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, fingerprint long")
    found = {r.doc_id: (r.fingerprint, r.component_id)
             for r in fingerprint_components(rows.repartition(5), words=4, distance=4).collect()}
    prints = {k: _plain_fingerprint(text, 4) for k, text in zip(ids, texts)}
    groups = _plain_groups(prints, 4)
    assert found == {k: (f"{prints[k]:016x}", groups[k]) for k in ids}
    assert len(set(groups.values())) < len(ids) - 20


@pytest.mark.parametrize("cell", [1 << 15, 64])
def test_dense_groups_keep_every_link(spark, monkeypatch, cell):
    """Fingerprints around a few centres, in cells of many members, also where
    cells are cut up."""
    monkeypatch.setattr(fingerprints, "CELL", cell)
    numbers = np.random.default_rng(cell)
    centres = numbers.integers(0, 1 << 63, 4)
    values = {int(c) ^ sum(1 << int(b) for b in numbers.choice(63, int(numbers.integers(0, 7)), replace=False))
              for c in centres for _ in range(150)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = fingerprint_links(prints, 4)
    assert links.count() < 40 * len(values)
    roots = {r.node: r.root for r in components(links).collect()}
    groups = _plain_groups({v: v for v in values}, 4)
    assert {v: roots.get(v, v) for v in values} == groups


def test_every_choice_of_strips_covers_the_distance():
    for size in (0, 10, 10**6, 10**9, 10**11):
        masks = [m % (1 << 64) for m in strip_masks(size, 4)]
        for _ in range(200):
            differing = sum(3 << 2 * s for s in random.sample(range(32), 4))
            assert any(mask & differing == 0 for mask in masks)


def test_long_texts_are_read_in_slices(monkeypatch):
    text = " ".join(f"Word{k % 97}" for k in range(3000)).encode()
    whole = [g for part in fingerprints._ngrams(text, 4) for g in part]
    monkeypatch.setattr(fingerprints, "SLICE", 50)
    assert [g for part in fingerprints._ngrams(text, 4) for g in part] == whole
    assert [g for part in fingerprints._ngrams(b" " * 500 + b"a" + b" " * 500 + b"B c", 4) for g in part] == [b"a b c"]


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert fingerprint_components(spark.createDataFrame([], schema)).isEmpty()
    rows = fingerprint_components(spark.createDataFrame([(None, "a b"), (7, "a b"), (8, "x y")], schema)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows if r.doc_id != 8) == [(False, None), (True, None)]

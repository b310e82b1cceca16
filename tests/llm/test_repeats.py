import hashlib
import random

import numpy as np

from pyspark.sql import functions as F

from flowlens.llm import repeats
from flowlens.llm.bytescan import SliceHasher
from flowlens.llm.repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows, length):
    """Remove bytes of strings seen before, reading documents in id order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            piece = data[i:i + length]
            if piece in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_brute_force_on_copies_edits_and_runs(spark):
    # Random letters made up for the test.
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, base = make(150), make(700)
    rows = [(i, make(rng.randrange(0, 300))) for i in range(20)]
    rows += [(100 + i, make(40) + shared[:rng.randrange(90, 150)] + make(30)) for i in range(15)]
    rows += [(200, base), (201, base), (202, base[:300] + "X" + base[301:]), (203, base[50:] + base[:50])]
    rows += [(300, "a" * 500), (301, "ab" * 300), (302, "a" * 99), (303, "a" * 100),
             (304, ""), (305, None), (-4, shared * 3)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    for length in (100, 20):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
               for r in remove_repeated_passages(df, length).collect()}
        assert got == brute_force(rows, length)


def test_rows_stored_twice_keep_their_text_and_empty_tables_work(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh") for _ in range(400))
    df = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "x"), (None, "short", None)], SCHEMA)
    got = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(-1, 0), (1, 0), (1, 0), (2, 400)]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_continuations_alike_in_half_a_hash_are_kept(spark):
    # Random letters made up for the test. All texts begin alike, and the ends
    # of each pair agree in the lower 32 bits of their hashes.
    letters = np.random.default_rng(3).integers(97, 123, 4_000_000).astype(np.uint8)
    hashes = SliceHasher(letters).windows(10)[::10]
    piece = lambda i: letters[10 * i:10 * i + 10].tobytes().decode()
    lower = hashes.astype(np.uint32)
    order = np.argsort(lower, kind="stable")
    alike = np.flatnonzero(np.diff(lower[order].astype(np.int64)) == 0)
    ends = {piece(i) for k in alike for i in order[k:k + 2]}
    assert len(ends) > 4
    rows = [(i, piece(np.argmin(hashes)) + end) for i, end in enumerate(sorted(ends))]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    assert [r.n_removed for r in remove_repeated_passages(df, 20).collect()] == [0] * len(rows)


def test_a_phrase_shared_by_all_texts_is_dealt_out(spark):
    # Random letters made up for the test, around a phrase of 90 bytes.
    rng = random.Random(9)
    make = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    phrase = make(90)
    rows = [(i, make(60) + phrase + make(60)) for i in range(3000)]
    rows += [(5000 + i, rows[i][1]) for i in range(0, 300, 3)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(6)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_passages(df).collect()}
    assert got == brute_force(rows, 100)

    runs = df.select(F.col("doc_id").alias("doc"), F.lit(0).alias("mark"), "text").mapInArrow(
        lambda batches: repeats._sample(batches, 100), repeats._RUNS).where("not settled")
    largest = runs.groupBy("rank").count().agg(F.max("count")).first()[0]
    common = repeats._common_ranks(runs)
    left = runs.join(common, "rank", "left_anti").groupBy("rank").count().agg(F.max("count")).first()[0]
    assert largest > 1000 > 10 * left

import random
import re

import pytest

from flowlens.llm import similar
from flowlens.llm.graph import components
from flowlens.llm.similar import keep_one_of_each, similar_documents

SCHEMA = "doc_id long, text string, size string"


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((rows[i][0], len(sets[i]), least[find(i)]) for i in range(len(rows)))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_components_match_brute_force(spark, words, percent):
    # Words made up for the test: chains of edits around the threshold, a
    # passage in many texts, short texts, odd white space and repeated ids.
    rng = random.Random(words)
    vocabulary = ["w%d" % i for i in range(300)] + ["É", "é"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows, doc_id = [], 500
    for _ in range(12):
        text = prose(rng.choice([12, 60, 150]))
        for _ in range(12):
            doc_id += rng.choice([-3, 1, 2, 7])
            rows.append((doc_id, " ".join(text)))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    passage = prose(40)
    rows += [(2000 + i, " ".join(prose(10) + passage + prose(rng.randrange(25)))) for i in range(60)]
    rows += [(3000, None), (3001, ""), (3002, " \n\t"), (3003, "One two"), (3004, "one\x0btwo"), (3005, "one"),
             (3006, " "), (3007, "É"), (3008, "é"), (3009, "two one"), (3003, "ONE TWO"), (3010, "three")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(6)
    got = sorted(tuple(r) for r in similar_documents(df, words, percent).collect())
    assert got == brute_force(rows, words, percent)
    kept = sorted(r.doc_id for r in keep_one_of_each(df, words, percent).collect())
    assert kept == [i for i, _, component in got if i == component]


def test_empty_table_and_missing_values(spark):
    df = spark.createDataFrame([(None, "a b c d e f", None), (4, "a b c d e f", None), (5, None, None)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df).collect()}
    assert got == {None: (2, None), 4: (2, None), 5: (0, 5)}
    assert similar_documents(df.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_texts_outside_all_pairs_are_dropped_before_the_shuffle(spark, monkeypatch):
    # Texts made up for the test: two near copies, texts of their own, and odd rows.
    words = [f"w{i}" for i in range(60)]
    rows = [(9, " ".join(words)), (4, " ".join([*words[:-1], "x"])), (None, None), (3, ""), (3, "a b c d e")]
    rows += [(i, " ".join(f"{i}-{w}" for w in words)) for i in range(20, 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    plans, store = [], similar.stored

    def noted(df, name):
        if name == "ngram-sets":
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return store(df, name)

    monkeypatch.setattr(similar, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = {r.doc_id: r.component_id for r in similar_documents(documents).where("n_shingles > 1").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {9: 4, 4: 4} | {i: i for i in range(20, 60)}
    assert all(re.search("BroadcastHashJoin .*LeftSemi", p) for p in plans) and plans

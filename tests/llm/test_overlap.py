import random
import re

from flowlens.llm.overlap import contaminated_words, remove_contaminated

DOCUMENTS = "doc_id long, text string, words string, item string"


def split(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(documents, benchmark, window):
    out = []
    for doc_id, text in documents:
        words, hit, items = split(text), set(), set()
        for item, passage in benchmark:
            wanted = split(passage)
            size = min(window, len(wanted))
            for k in range(len(wanted) - size + 1 if wanted else 0):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == wanted[k:k + size]:
                        hit |= set(range(i, i + size))
                        items.add(str(item))
        out.append((doc_id, len(words), len(hit), sorted(items)))
    return sorted(out, key=str)


def test_hits_match_brute_force(spark):
    # Words made up for the test; few of them, so that parts of windows recur.
    rng = random.Random(2)
    prose = lambda n: [rng.choice(["a", "b", "c", "d", "É", "x1"]) for _ in range(n)]
    benchmark = [(i, " ".join(prose(n))) for i, n in enumerate([1, 3, 4, 5, 6, 10, 11, 12, 25, 40, 60])][2:]
    benchmark += [(20, None), (21, ""), (22, "--"), (9, "zz yy"), (23, benchmark[-1][1])]
    documents = [(i, ", ".join(prose(rng.randrange(60)))) for i in range(60)]
    for i in range(40):
        wanted = rng.choice(benchmark)[1] or ""
        words = wanted.split(" ")
        low = rng.randrange(len(words))
        documents.append((100 + i, " ".join(prose(5)) + "-" + wanted.upper() + "." + " ".join(words[low:low + 12])))
    documents += [(500, None), (501, ""), (502, "ZZ\nyy"), (502, "zz y")]
    df = spark.createDataFrame([(i, t, "w", "i") for i, t in documents], DOCUMENTS).repartition(4)
    items = spark.createDataFrame(benchmark, "item_id int, text string")
    got = contaminated_words(df, items).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == brute_force(documents, benchmark, 10)
    assert all(sum(s.last - s.first + 1 for s in r.spans or []) == r.n_hit for r in got)
    clean = sorted(r.doc_id for r in got if not r.n_hit)
    assert sorted(r.doc_id for r in remove_contaminated(df, items).collect()) == clean


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", "w", "i"), (None, None, None, None)], DOCUMENTS)
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert contaminated_words(df.limit(0), items).count() == 0
    assert {(r.doc_id, r.n_hit) for r in contaminated_words(df, items.limit(0)).collect()} == {(1, 0), (None, 0)}
    assert {(r.doc_id, r.n_hit) for r in contaminated_words(df, items).collect()} == {(1, 2), (None, 0)}

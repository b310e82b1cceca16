"""Held-out quality of the trained models, and rows that are easy to get wrong."""

import numpy as np
import pytest

from flowlens.llm import queries
from flowlens.llm.quality import LineModel, keep_good, marginals
from flowlens.llm.toxicity import READINGS, character_model, learn_toxicity, restore, score_toxicity


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


def held_out_area(spark, scores, tables, label):
    """Chance that a held-out document with label 1 scores above one with 0."""
    rows = (scores.where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
            .select("score", label).toPandas())
    rank, good = rows.score.rank().to_numpy(), rows[label].to_numpy() == 1
    return (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_quality_of_held_out_documents(spark, tables):
    assert held_out_area(spark, queries.document_quality(spark, tables), tables, "quality") > 0.98


def test_toxicity_of_held_out_documents(spark, tables):
    assert held_out_area(spark, queries.document_toxicity(spark, tables), tables, "toxic") > 0.93


def test_language_of_held_out_documents(spark, tables):
    found = queries.document_languages(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.99


def test_odd_rows_have_scores(spark, tables, tmp_path):
    # Rows made up for the test, beside ordinary ones to learn from.
    rows = [(-1, None), (-2, ""), (-3, "12 345 !!"), (-4, "\n\n"), (-5, "the " * 200_000), (-6, "twice"), (-6, "twice"), (None, "no id")]
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in rows],
                                "doc_id long, text string, lang string, source string, n_chars long")
    documents = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 1500")
    documents.unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.document_quality, queries.document_toxicity, queries.document_languages,
                  queries.document_repetition):
        found = [r for r in query(spark, str(tmp_path)).collect() if r.doc_id is None or r.doc_id < 0]
        assert len(found) == len(rows)
        assert all(0 <= r.score <= 1 for r in found if "score" in r)
        if "lang_pred" in found[0]:
            assert {r.doc_id for r in found if r.lang_pred == "und"} == {-1, -2, -3, -4}


def test_marginals_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    unary, change, bounds = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 4, 5, 9])
    good, _ = marginals(unary, change, bounds)
    for low, high in zip(bounds[:-1], bounds[1:]):
        total, by_line = 0.0, np.zeros(high - low)
        for mask in range(1 << (high - low)):
            y = np.array([mask >> k & 1 for k in range(high - low)])
            weight = np.exp(unary[low:high] @ y + sum(change[a, b] for a, b in zip(y, y[1:])))
            total, by_line = total + weight, by_line + weight * y
        if high > low:
            assert np.allclose(good[low:high], by_line / total)


def test_keeping_good_documents_keeps_their_columns(spark):
    model = LineModel(np.r_[np.zeros(33), 1.0], np.zeros((2, 2)), 0.2)
    df = spark.createDataFrame([(1, "some text", 3, 4), (2, None, 5, 6)], "doc_id int, text string, quality_score int, row int")
    assert [tuple(r) for r in keep_good(df, model).collect()] == [(1, "some text", 3, 4)]
    assert keep_good(df.limit(0), model).columns == df.columns


def test_disguised_words_are_restored_and_scored(spark):
    # Insults and their spellings made up for the test.
    bad = ["you are an idiot and a moron", "such a stupid idiot", "a moron and a loser", "what a stupid loser", "idiot loser moron"]
    fine = ["you are a friend and a teacher", "such a lovely garden", "a river and a stone", "what a quiet morning", "paper table chair"]
    texts = [(i, t + f" w{i}", int(t in bad)) for i, t in enumerate((bad + fine) * 8)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    letters = character_model(df)
    for word, wanted in {"1d10t": ("idiot", "dot"), "m0r0n": ("moron",), "stuuupid": ("stupid",), "l.o.s.e.r": ("loser",)}.items():
        assert restore(word, letters) in wanted
    assert all("a" <= letter <= "z" for letter in "".join(READINGS.values()))
    model = learn_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), df)
    new = spark.createDataFrame([(1, "that m0r0n and l0ser"), (2, "i d i o t s t u p i d"), (3, "a g00d garden"), (4, None)],
                                "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert got[1] > 0.5 > max(got[3], got[4])


def test_disguised_words_are_found_wherever_they_stand(spark):
    # Insults and their spellings made up for the test.
    bad = ["you are an idiot and a moron", "such a stupid idiot", "a moron and a loser", "what a stupid loser", "idiot loser moron"]
    fine = ["you are a friend and a teacher", "such a lovely garden", "a river and a stone", "what a quiet morning", "paper table chair"]
    df = spark.createDataFrame([(i, t + f" w{i}", int(t in bad)) for i, t in enumerate((bad + fine) * 8)],
                               "doc_id long, text string, toxic int")
    model = learn_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), df)
    gaps = " ".join
    hidden = ["such a m o r o n", gaps("youareanidiot"), "m 0 r 0 n", "what a l 0 $ e r", "stu" + "u" * 60 + "pid",
              gaps("youareafriendandateacher" + "moron" + "suchalovelygardenandariver"), "you.are.a.friend.and.a.teacher.and.a.m0r0n"]
    plain = ["such a r i v e r", gaps("youareafriend"), "g a r d 3 n", gaps("youareafriendandateacher" + "suchalovelygardenandariver"),
             "1 2 3 4 5 6", "a b"]
    new = spark.createDataFrame(list(enumerate(hidden + plain)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert min(got[i] for i in range(len(hidden))) > 0.5 > max(got[i] for i in range(len(hidden), len(got)))


def test_every_labelled_text_counts_towards_toxicity(spark):
    # Insults made up for the test. Each stands in 3 of 24,000 texts.
    rng = np.random.default_rng(3)
    insults = ["".join(rng.choice(list("bdfgklmnprstvwz"), 9)) for _ in range(200)]
    texts = [(i, f"a river and a {insults[i // 120]} w{i}" if i % 40 == 7 else f"a river and a stone w{i}", int(i % 40 == 7))
             for i in range(24_000)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = learn_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), df)
    new = spark.createDataFrame([(i, f"a {word}") for i, word in enumerate([*insults, "stone"])], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert min(got[i] for i in range(len(insults))) > 0.5 > got[len(insults)]

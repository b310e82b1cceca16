from flowlens.llm.labelled import labelled_sample


def test_rare_labels_come_first(spark):
    rows = [(k, f"text {k}", "rare" if k % 1000 == 7 else "common") for k in range(5000)]
    df = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, lang string")
    labels = df.select("doc_id", "lang")
    for limit, least, rare in ((60, 10, 5), (8, 4, 4), (3, 40, None)):
        found = labelled_sample(df.dropDuplicates(["doc_id"]), labels, "lang", limit, least).collect()
        assert len(found) == len({r.text for r in found}) == limit
        assert rare is None or sum(r.label == "rare" for r in found) == rare
    plain = labelled_sample(df.dropDuplicates(["doc_id"]), labels, "lang", 50).collect()
    assert len(plain) == 50

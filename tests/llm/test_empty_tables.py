"""Fitting and scoring without labelled documents, and without any."""

import pytest

from flowlens.llm.language import fit_language_model, identify_languages
from flowlens.llm.quality import keep_good, learn_quality, score_quality
from flowlens.llm.toxicity import learn_toxicity, score_toxicity


@pytest.mark.parametrize("rows", [[], [(1, "A plain text."), (2, None)]])
def test_models_without_labels(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, lang string")
    toxicity = score_toxicity(documents, learn_toxicity(documents, labels, documents)).collect()
    assert [r.doc_id for r in toxicity] == [r[0] for r in rows] and all(0 <= r.score < 0.1 for r in toxicity)
    quality = learn_quality(documents, labels)
    assert [r.quality_score for r in score_quality(documents, quality).collect()] == [0.5] * len(rows)
    assert keep_good(documents, quality).count() == len(rows)
    languages = identify_languages(documents, fit_language_model(documents, labels)).collect()
    assert [(r.lang_pred, r.score) for r in languages] == [("und", 0.0)] * len(rows)

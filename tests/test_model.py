import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import Vocabulary
from flowlens.operators.metrics import best_possible_accuracy
from flowlens.operators.model import Detector, train_detector


@pytest.fixture(scope="module")
def flows(spark):
    # Flows made up for the test: the class follows a planted rule on the
    # categories, with some noise.
    rnd = random.Random(11)
    protos, services, states = ["tcp", "udp", "arp", "ax.25", "a/n"], ["-", "dns", "http"], ["FIN", "INT", "CON"]
    rows = []
    for i in range(3000):
        p, s, t = rnd.choice(protos), rnd.choice(services), rnd.choice(states)
        label = ("Generic" if (p, s) == ("udp", "dns") else "Exploits" if s == "http" and p == "tcp"
                 else "DoS" if p in ("ax.25", "a/n") else "Normal")
        if rnd.random() < 0.1:
            label = rnd.choice(["Normal", "Worms"])
        rows.append((i, p, s, t, float(i % 7), label))
    return spark.createDataFrame(rows, "id long, proto string, service string, state string, "
                                       "dur double, attack_cat string")


@pytest.fixture(scope="module")
def fitted(flows):
    vocab = Vocabulary.fit(flows, ["proto", "service", "state"])
    return train_detector(flows, vocab, "attack_cat", "id")


def test_forest_shape_and_importances(spark, fitted):
    assert len(fitted.forest_model.trees) == 100
    imp = fitted.importances(spark).collect()
    assert len(imp) == fitted.vocabulary.size
    assert all(r.importance >= 0 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert [r.importance_rank for r in imp] == list(range(1, len(imp) + 1))


def test_accuracy_near_ceiling(flows, fitted):
    scored = fitted.score(flows)
    accuracy = scored.where(F.col("predicted") == F.col("attack_cat")).count() / flows.count()
    ceiling = best_possible_accuracy(flows, ["proto", "service", "state"], "attack_cat").first()
    assert accuracy >= ceiling.best_accuracy - 0.02
    assert accuracy > ceiling.majority_share


def test_grid_scoring_equals_per_row_forest(spark, flows, fitted):
    extra = spark.createDataFrame([(9001, "qz-77", "imap", "CLO", 0.0, None),
                                   (9002, None, None, None, 0.0, None)], flows.schema)
    rows = flows.unionByName(extra)
    grid = {r.id: r.predicted for r in fitted.score(rows).collect()}
    per_row = fitted.classify_vectors(fitted.encoder.transform(rows))
    direct = {r.id: r.predicted for r in per_row.collect()}
    assert grid == direct
    assert set(grid.values()) <= set(fitted.classes)


def test_save_and_reload_predict_alike(spark, flows, fitted, tmp_path):
    folder = str(tmp_path / "detector")
    fitted.save(spark, folder, tag="t")
    again = Detector.load(spark, folder)
    assert again.features == fitted.features and again.classes == fitted.classes
    a = {r.id: r.predicted for r in fitted.score(flows).collect()}
    b = {r.id: r.predicted for r in again.score(flows).collect()}
    assert a == b


def test_numeric_features_extend_the_vector(spark, flows):
    vocab = Vocabulary.fit(flows, ["proto", "service", "state"])
    fitted = train_detector(flows, vocab, "attack_cat", "id", trees=5, numeric_columns=["dur"])
    assert fitted.features[-1] == "dur"
    assert fitted.score(flows).count() == flows.count()

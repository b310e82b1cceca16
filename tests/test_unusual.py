"""Planted odd flows among normal ones, made up for the test."""

import math
import random

import pytest

from flowlens.operators.unusual import NormalTraffic, learn_normal_traffic

COLUMNS = ["packets", "bytes", "dur", "same"]
SCHEMA = "id int, packets int, bytes long, dur double, same int"


@pytest.fixture(scope="module")
def normal(spark):
    random.seed(2)
    rows = []
    for k in range(5000):
        packets = int(random.lognormvariate(3, 1)) + 1
        rows.append((k, packets, int(packets * random.uniform(80, 120)), random.lognormvariate(0, 1), 7))
    rows[5] = (5, None, 900, float("nan"), None)
    return spark.createDataFrame(rows, SCHEMA)


def test_planted_flows_stand_out(spark, normal, tmp_path):
    learned = learn_normal_traffic(normal.drop("id"), COLUMNS)
    learned.save(spark, str(tmp_path / "model"))
    model = NormalTraffic.load(spark, str(tmp_path / "model"))
    share = model.score(normal, ["id"]).where("unusual").count() / 5000
    assert 0.005 <= share <= 0.015
    planted = [(1, 20, 20 * 100, 1.0, 7), (2, 20, 20 * 100, 1.0, 7), (3, None, None, None, None),
               (4, 20, 9_000_000, 1.0, 7),  # far too many bytes
               (5, 400, 2_000, 1.0, 7),  # both common alone, but never together
               (6, 20, 2_000, float("inf"), 7), (7, 20, 2_000, 1.0, 7_000_000)]
    found = {r.id: r for r in model.score(spark.createDataFrame(planted, SCHEMA), ["id"]).collect()}
    assert [k for k, r in found.items() if r.unusual] == [4, 5, 6, 7]
    assert found[1].score == found[2].score
    assert all(r.score is not None and math.isfinite(r.score) for r in found.values())


def test_little_or_nothing_to_learn_from(spark, normal):
    nothing = learn_normal_traffic(normal.drop("id").limit(0), COLUMNS).score(normal, ["id"])
    assert nothing.where("unusual or score is null or isnan(score)").isEmpty() and nothing.count() == 5000
    one = learn_normal_traffic(normal.drop("id").limit(1), COLUMNS).score(normal, ["id"])
    assert one.where("score is null or isnan(score)").isEmpty()

import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators.thresholds import alert_thresholds
from flowlens.plans import scoring, streams
from flowlens.plans.common import tables


def test_every_threshold_matches_a_count_over_all_rows(spark):
    # Scores made up for the test; many lie exactly on a threshold.
    rng = random.Random(8)
    rows = [(rng.randrange(101) / 100 if k % 2 else rng.random() ** 2, k % 3 == 0) for k in range(3000)]
    rows += [(0.0, False), (1.0, True), (-1e-17, False), (0.29, True), (0.57, False), (0.58, False)]
    df = spark.createDataFrame(rows, "score double, attack boolean")
    found = alert_thresholds(df, F.col("score"), F.col("attack"), 0.05).orderBy("threshold_pct").collect()
    attacks = sum(a for _, a in rows)
    chosen = None
    for k, r in enumerate(found):
        caught = sum(a and s > k / 100 for s, a in rows)
        false_alarms = sum(not a and s > k / 100 for s, a in rows)
        share = false_alarms / (len(rows) - attacks)
        assert (r.threshold_pct, r.alerts) == (k, caught + false_alarms)
        assert r.caught_share == pytest.approx(caught / attacks) and r.false_alarm_share == pytest.approx(share)
        chosen = k if chosen is None and share <= 0.05 else chosen
    assert [r.threshold_pct for r in found if r.chosen] == [chosen] and len(found) == 101


def test_without_rows_the_lowest_threshold_is_chosen(spark):
    df = spark.createDataFrame([], "score double, attack boolean")
    found = alert_thresholds(df, F.col("score"), F.col("attack")).collect()
    assert len(found) == 101 and {(r.alerts, r.caught_share, r.false_alarm_share) for r in found} == {(0, 0.0, 0.0)}
    assert [r.threshold_pct for r in found if r.chosen] == [0]


def test_live_detection_uses_the_threshold_chosen_last(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for allowed in (0.01, 1.0):
        table = scoring.choose_alert_threshold(spark, folder, allowed)
        limit = table.where("chosen").first().threshold_pct / 100
        assert scoring.alert_threshold(tables(spark, folder)) == limit
    assert limit == 0
    live = streams.apply_alert_threshold(spark, folder)
    assert live.count() == spark.read.parquet(f"{folder}/topic_records.parquet").count()
    assert live.where("status = 'ok' and (anomaly is null or anomaly != (attack_score > 0))").isEmpty()
    assert live.where("status != 'ok' and (anomaly is not null or attack_score is not null)").isEmpty()

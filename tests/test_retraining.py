"""Retraining starts from the flows that the current detector learned from."""

from flowlens.plans import training
from flowlens.plans.common import tables, write_table

FLOWS = "id long, proto string, service string, state string, attack_cat string"


def test_cleaned_flows_are_taken_from_the_training_job(spark, tmp_path, monkeypatch):
    flows = spark.createDataFrame([(i, "tcp", "dns", "FIN" if i % 3 else "CON", "DoS" if i % 3 else "Normal")
                                   for i in range(60)], FLOWS)
    catalog = spark.createDataFrame([(1, "proto_tcp", "proto", "tcp"), (2, "service_dns", "service", "dns"),
                                     (3, "state_CON", "state", "CON"), (4, "state_FIN", "state", "FIN")],
                                    "position int, feature string, source_column string, category string")
    flows.write.parquet(str(tmp_path / "train_flows.parquet"))
    catalog.write.parquet(str(tmp_path / "feature_catalog.parquet"))
    t, cleanings = tables(spark, str(tmp_path)), []

    def clean(t, folder):
        cleanings.append(folder)
        return write_table(t.train_flows().where("id < 50"), f"{folder}/cleaned")

    monkeypatch.setattr(training, "clean", clean)
    monkeypatch.setattr(training, "profile", lambda df, folder: df)
    training.run_clean_profile_train(t)
    assert training.cleaned_flows(t).count() == 50 and len(cleanings) == 1
    flows.limit(5).write.mode("append").parquet(str(tmp_path / "train_flows.parquet"))
    assert training.cleaned_flows(t).count() > 50 and len(cleanings) == 2

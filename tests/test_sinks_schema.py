import pytest

from flowlens.sources.flows import require_flow_schema, schema_report
from flowlens.streaming.sinks import ChangeLog


def test_change_log_replayed_batch_changes_nothing(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("a", 5)], "k string, n long")
    log.append(first, 0)
    log.append(second, 1)
    log.append(second, 1)  # the same batch again, as after a failure
    assert {r.k: r.n for r in log.current(spark).collect()} == {"a": 5, "b": 2}


def test_schema_report_and_refusal(spark):
    good = spark.createDataFrame([], "id bigint, proto string, proto_index double, extra int")
    rows = {(r.column_name, r.status) for r in schema_report({"t": good}).collect()}
    assert ("id", "ok") in rows and ("proto_index", "optional") in rows
    assert ("extra", "extra") in rows and ("stime", "missing") in rows
    with pytest.raises(ValueError, match="stime: missing"):
        require_flow_schema({"t": good})
    wrong = spark.createDataFrame([], "id string")
    report = {r.column_name: r.status for r in schema_report({"t": wrong}).collect()}
    assert report["id"] == "wrong_type"

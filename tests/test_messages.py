import json
import math

from pyspark.sql import functions as F

from flowlens.functions.json import plain_numbers
from flowlens.operators.features import Vocabulary
from flowlens.operators.messages import decode, encode_rows, gate, indicator_message


def _records(spark, bodies):
    rows = [(0, i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "topic_partition int, topic_offset long, value binary")


def test_gate_statuses(spark):
    bodies = [b'{"b": 0, "a": 1}', b'{"a": 1, "b": 0, "z": "x"}', b'{"a": 1}',
              b'{"a": 1, "b": null}', b'{"a": 1, "b": "x"}', b'{"a": true, "b": 0}',
              b'{"a": [1], "b": 0}', b'{oops', b'[1]', b'null', b'', b'\xff\xfe{"a": 1}',
              b'{"a": 1.0, "b": 0.0, "id": 42}', b'{"a": 1, "b": "1"}']
    out = gate(_records(spark, bodies), ["a", "b"]).orderBy("topic_offset").collect()
    assert [r.status for r in out] == [
        "ok", "ok", "missing_features", "invalid_value", "invalid_value", "invalid_value",
        "invalid_value", "malformed", "malformed", "malformed", "malformed", "malformed", "ok",
        "invalid_value"]
    assert out[0].feature_values == [1.0, 0.0]
    assert out[2].missing == 1 and out[7].missing is None
    assert out[12].flow_id == 42 and out[3].feature_values is None


def test_only_one_whole_object_is_accepted(spark):
    # Bodies deliberately malformed for the test, but for the last two.
    bodies = [b'{"a": 1} {"a": 1}', b'{"a": 1}xx}', b'{"a": 1}],[{"a": 1}', b'{"a": 1}}{"b":{}', b'{"a": 1}, {"a": 1}',
              b'{"a": 1},"w":{"a": 1}', b'{"a": 0, "a": 1}', b' {"a": 1}\n']
    out = gate(_records(spark, bodies), ["a"]).orderBy("topic_offset").collect()
    assert [r.status for r in out] == ["malformed"] * 6 + ["ok"] * 2
    assert out[6].feature_values == [1.0]


def test_decode_numbers(spark):
    bodies = [b'{"id": 5, "dur": 1.5, "spkts": 3, "sttl": 2.5, "proto_x": 1}',
              b'{"id": "5", "dur": "1.5", "spkts": 3.0, "p": 1}', b'[]']
    out = decode(_records(spark, bodies), ["proto_x", "proto_y"]).orderBy("topic_offset").collect()
    assert (out[0].flow_id, out[0].dur, out[0].spkts, out[0].sttl, out[0].feature_keys) == (
        5, 1.5, 3, None, 1)
    assert (out[1].flow_id, out[1].dur, out[1].spkts, out[1].feature_keys) == (None, None, 3, 0)
    assert out[2].malformed and out[2].feature_keys is None


def test_encode_rows_round_trip(spark):
    schema = "id long, stime timestamp, s string, d double, i int"
    # Text with quotes, a backslash and non-ASCII characters, made up for the test.
    rows = spark.createDataFrame(
        [(1, None, 'say "hi" \\ ünï ☃', float("nan"), None), (2, None, None, 2.5, 7)], schema)
    rows = rows.withColumn("stime", F.lit("2026-03-02 00:04:07.881695").cast("timestamp"))
    encoded = rows.select(encode_rows(rows).alias("value"))
    parsed = [json.loads(r.value) for r in encoded.collect()]
    assert parsed[0]["d"] is None and parsed[0]["i"] is None and "i" in parsed[0]
    assert parsed[0]["s"] == 'say "hi" \\ ünï ☃'
    assert parsed[0]["stime"] == "2026-03-02T00:04:07.881695Z"
    back = encoded.select(F.from_json("value", schema, {"timestampFormat":
                                                        "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r"))
    got = [r.r for r in back.collect()]
    assert got[1].d == 2.5 and got[1].i == 7 and got[0].s == 'say "hi" \\ ünï ☃'


def test_indicator_message_blocks(spark):
    vocab = Vocabulary(["proto", "state"], {"proto": ["a/n", "tcp"], "state": ["CON", "no"]})
    df = spark.createDataFrame([(1, "tcp", "no", 3, float("nan")), (2, "zz", None, None, 1.5)],
                               "id long, proto string, state string, n int, d double")
    out = [json.loads(r.value) for r in
           indicator_message(df, vocab, "id", ["n", "d"]).orderBy("id").collect()]
    assert out[0] == {"id": 1, "n": 3, "d": None, "proto_a/n": 0.0, "proto_tcp": 1.0,
                      "state_CON": 0.0, "state_no": 1.0}
    assert out[1]["proto_a/n"] + out[1]["proto_tcp"] == 0.0 and out[1]["d"] == 1.5
    present = indicator_message(df, vocab, "id", ["n", "d"],
                                present_columns=F.array(F.lit("d"))).orderBy("id").collect()
    assert "n" not in json.loads(present[0].value) and "d" in json.loads(present[0].value)
    assert not math.isnan(out[1]["d"])


def test_sound_messages_are_read_in_one_step_and_others_as_before(spark):
    # Message bodies made up for the test, most of them damaged on purpose.
    bodies = ['{"a":1,"A":2.5,"id":5}', '{"a":1,"A":0} ', '{"a":1,"a":"x","A":0}', '{"a":"1","A":0}', '{"a":true,"A":0}',
              '{"a":null,"A":0}', '{"a":1,"A":0},{"a":2}', '{"a":1,"A":0}],"v":[{"a":2,"A":0}', '{"a":NaN,"A":0}',
              '{"a":"NaN","A":0}', "{'a':1,'A':0}", '{"a":1,"A":0,"id":5.0}', '{"a":1,"A":0,"id":"5"}', '{"a":1', "", None]
    records = spark.createDataFrame([(b,) for b in bodies], "body string")
    read = plain_numbers(F.col("body"), [("a", "double"), ("A", "double"), ("id", "bigint")])
    found = [r[0] and tuple(r[0]) for r in records.select(read).collect()]
    assert found == [(1.0, 2.5, 5), (1.0, 0.0, None), None, None, None, (None, 0.0, None)] + [None] * 10
    checked = gate(records.withColumn("value", F.col("body").cast("binary")), ["a", "A"]).collect()
    assert [r.status for r in checked] == ["ok", "ok", *["invalid_value"] * 4, *["malformed"] * 3, "invalid_value",
                                           "malformed", "ok", "ok", *["malformed"] * 3]
    assert [checked[i].flow_id for i in (0, 11, 12)] == [5, 5, None]

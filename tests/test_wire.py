"""Decoding and encoding of the report wire format."""

import json

from pyspark.sql import functions as F

from skyledger.functions.wire import decode_reports, encode_report, json_kind, to_reports


def _messages(spark, values):
    return spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)],
                                 "offset bigint, value binary")


def test_malformed_values(spark):
    # Made-up message values, deliberately broken for the test.
    values = ['{"Tag":"A","Lat":1,"Lon":2.5,"X":1}', '{"tag":"A","lat":1.0,"lon":2.0}',
              '{"Tag":"A","Lat":"bad","Lon":2.0}', '{"Tag":"A","Lat":"1.5","Lon":2.0}',
              '{"Tag":"B","Lat":"NaN","Lon":2.0}', 'not json', '{"Tag":"A","Lat":1.0', '[{"Tag":"A"}]',
              '{}', '', None]
    rows = decode_reports(_messages(spark, values), keep=["offset"]).orderBy("offset").collect()
    got = [(r["Tag"], r["Lat"], r["Lon"]) for r in rows]
    assert got[0] == ("A", 1.0, 2.5)
    assert got[1] == (None, None, None)
    assert got[2] == ("A", None, 2.0)
    assert got[3] == ("A", None, 2.0)
    assert got[4][0] == "B" and got[4][1] != got[4][1]
    assert all(g == (None, None, None) for g in got[5:])


def test_values_that_only_look_right(spark):
    # Made-up message values: bytes that aren't UTF-8, text after the object, wrong quotes and wrong types.
    good = b'{"Tag":"A","Lat":1.0,"Timestamp":"2026-05-04T10:00:00"}'
    values = [good, b'{"Tag":"\xff","Lat":1.0}', good + b" junk", good + b"}", b"{'Tag':'A','Lat':1.0}",
              b'{"Tag":7,"To":{"x":1},"Lat":2}', b'{"Tag":"A","Timestamp":"12:30"}', b'{"Tag":"A","Alt":"Infinity"}']
    rows = spark.createDataFrame(list(enumerate(map(bytearray, values))), "offset bigint, value binary")
    found = to_reports(decode_reports(rows, keep=["offset"]), keep=["offset"]).orderBy("offset").collect()
    assert [(r["tag"], r["lat"]) for r in found] == [("A", 1.0), *[(None, None)] * 4, (None, 2.0), ("A", None), ("A", None)]
    assert [r["ts"] is not None for r in found] == [True] + [False] * 7
    assert found[5]["destination"] is None and found[7]["alt"] is None


def test_repeated_keys_and_second_values(spark):
    # Made-up message values: keys given twice, and texts that hold more than one value.
    values = ['{"Tag":"A","X":1,"X":2}', '{"Tag":"A","Tag":"B"}', '{"Tag":"A"}] x', '{"Tag":"A"},{"Tag":"B"}',
              '{"Tag":"A","X":[{"y":1} ]}', ' {"Tag":"A"}\n', '{"Tag":"A"}]}', '{"Tag":{"a":1,"a":2},"To":"B"}']
    rows = decode_reports(_messages(spark, values), keep=["offset"]).orderBy("offset").collect()
    assert [r["Tag"] for r in rows] == ["A", "B", None, None, "A", "A", None, None] and rows[7]["To"] == "B"


def test_messages_are_parsed_once(spark):
    wire = decode_reports(_messages(spark, ["{}"]), keep=["offset"]).where("Lat > 0 AND Lon > 0 AND Tag = 'A'")
    plan = wire._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2  # the second is for texts with a bracket after a brace


def test_json_kinds(spark):
    values = ['{"a":1}', '[1]', '5', '"s"', 'nope', '{"a":', None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(json_kind(F.col("t"))).collect()] == \
        ["object", "array", "scalar", "scalar", "invalid", "invalid", None]


def test_encode_then_decode_round_trip(spark):
    rows = [("AB12", "EGLL", "KJFK", "2026-05-04 10:11:12.345", 51.5, -0.12, 35000.0),
            (None, None, "", "2026-05-04 00:00:00", float("nan"), 180.0, None)]
    df = spark.createDataFrame(rows, "tag string, `to` string, `from` string, ts string, lat double, "
                                     "lon double, alt double").withColumn("timestamp", F.to_timestamp("ts"))
    enc = df.select(encode_report().alias("value"))
    texts = [r[0] for r in enc.collect()]
    assert json.loads(texts[0])["Timestamp"] == "2026-05-04T10:11:12.345Z"
    assert json.loads(texts[1])["Lat"] == "NaN" and json.loads(texts[1])["Tag"] is None
    back = to_reports(decode_reports(enc.select(F.col("value").cast("binary").alias("value")))).collect()
    assert back[0]["tag"] == "AB12" and back[0]["destination"] == "EGLL" and back[0]["alt"] == 35000.0
    assert str(back[0]["ts"]) == "2026-05-04 10:11:12.345000"
    assert back[1]["lat"] != back[1]["lat"] and back[1]["origin"] == ""

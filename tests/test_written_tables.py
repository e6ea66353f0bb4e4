"""Queries that write tables or messages: what lands is what they return."""

import json

import pytest

from skyledger.plans.history import dedup_history, history_to_messages, range_to_messages, validate_history
from skyledger.plans.messages import message_quarantine
from skyledger.streaming.jobs import Topic, stream_border_crossings, stream_watermarked_traffic
from skyledger.sources import read_messages

# Reports made up for the test: the first sets the slices, p3 is p2 stored again, p5 has no usable place.
REPORTS = [("p1", "AA1", 0, 10.0), ("p3", "AA1", 70, 11.0), ("p2", "AA1", 70, 11.0), ("p4", None, 30, 12.0), ("p5", "BB2", 61, 95.0)]


@pytest.fixture()
def history(spark, tmp_path):
    rows = spark.createDataFrame(REPORTS, "position_id string, tag string, s long, lat double")
    rows.selectExpr("position_id", "tag", "'ESSA' AS `to`", "'ENGM' AS `from`", "timestamp_seconds(1777800000 + s) AS timestamp",
                    "lat", "0D AS lon", "1000D AS alt").write.parquet(f"{tmp_path}/positions.parquet")
    return str(tmp_path)


def test_messages_land_in_time_order(spark, history):
    sent = history_to_messages(spark, history, target=f"{history}/sent").collect()
    assert [(r["slice"], r["position_id"]) for r in sent] == [(0, "p4"), (1, "p5"), (1, "p2"), (1, "p3")]
    assert json.loads(sent[0]["value"])["Tag"] is None
    assert spark.read.parquet(f"{history}/sent").where("key IS NULL").count() == 4
    some = range_to_messages(spark, history, "2026-05-03 09:20:00", "2026-05-03 09:21:01").collect()
    assert [r["position_id"] for r in some] == ["p4"]


def test_history_is_split_and_deduplicated(spark, history):
    found = validate_history(spark, history, f"{history}/valid", f"{history}/rest").collect()
    assert {r["position_id"]: r["problem"] for r in found} == {"p1": None, "p2": None, "p3": None, "p4": None, "p5": "out_of_range"}
    assert spark.read.parquet(f"{history}/valid").count() == 4 and spark.read.parquet(f"{history}/rest").count() == 1
    with pytest.raises(Exception, match="invalid report p5"):
        validate_history(spark, history, on_invalid="fail")
    dedup_history(spark, history, f"{history}/distinct")
    assert {r["position_id"] for r in spark.read.parquet(f"{history}/distinct").collect()} == {"p1", "p2", "p4", "p5"}


def test_quarantine_is_written(spark, small_dir, tmp_path):
    found = message_quarantine(spark, small_dir, f"{tmp_path}/quarantine")
    assert found.count() == spark.read.parquet(f"{tmp_path}/quarantine").count() > 0


def test_live_views_read_any_topic_folder(spark, small_dir, tmp_path):
    read_messages(spark, small_dir).write.parquet(f"{tmp_path}/landed")
    topic = Topic(path=f"{tmp_path}/landed", options={"maxFilesPerTrigger": "1"})
    traffic = stream_watermarked_traffic(spark, small_dir, topic=topic)
    assert traffic.count() == traffic.select("window_start", "country").distinct().count() > 0
    crossings = stream_border_crossings(spark, small_dir, topic=topic).collect()
    assert crossings and all(0 <= r["crossings"] < r["reports"] for r in crossings)

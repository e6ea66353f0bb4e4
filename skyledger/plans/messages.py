"""Landed topic records: decoding, quarantine and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions.geo import valid_coordinates
from skyledger.functions.wire import decode_reports, json_kind, parse_time, to_reports, value_text, wire_field, with_parsed
from skyledger.plans.common import stored
from skyledger.session import ensure_utc
from skyledger.sources import read_messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_messages(spark, data_dir)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record as a typed report, keeping its partition and offset."""
    wire = decode_reports(_messages(spark, data_dir), keep=["partition", "offset"])
    return to_reports(wire, keep=["partition", "offset"])


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``outcome``: the first decoding problem of each record, or 'valid'."""
    staged = with_parsed(messages.select("*", value_text("value").alias("_text")), F.col("_text"), "_report")
    field = lambda name: wire_field(F.col("_report"), name)
    outcome = (F.when(F.col("value").isNull(), F.lit("null_value"))
               .when(F.octet_length("value") == 0, F.lit("empty"))
               .when(F.col("_report").isNull(), F.when(json_kind(F.col("_text")).isin("array", "scalar"), "not_object").otherwise("not_json"))
               .when(~valid_coordinates(field("Lat"), field("Lon")), F.lit("bad_coordinates"))
               .when(parse_time(field("Timestamp")).isNull(), F.lit("bad_timestamp"))
               .otherwise(F.lit("valid")))
    return staged.withColumn("outcome", outcome).drop("_report")


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of topic records per decoding outcome."""
    return (classify_messages(_messages(spark, data_dir)).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def quarantine_reason(messages: DataFrame) -> DataFrame:
    """Records that cannot yield a valid report, with reason and text."""
    c = classify_messages(messages)
    reason = (F.when(F.col("outcome").isin("null_value", "empty", "not_json", "not_object"), F.lit("unreadable"))
              .when(F.col("outcome") == "bad_coordinates", F.lit("bad_coordinates")))
    return (c.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", F.col("_text").alias("value_text")))


def message_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the topic records that cannot yield a valid report to a table of their own."""
    return stored(quarantine_reason(_messages(spark, data_dir)), target, "message-quarantine")


LATENESS_BUCKETS = [("under_10s", 10.0), ("under_1m", 60.0), ("under_1h", 3600.0), ("under_1d", 86400.0)]


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of broker time minus report time, for records whose time parses."""
    wire = decode_reports(_messages(spark, data_dir), keep=["timestamp"])
    ts = parse_time(F.col("Timestamp"))
    late = wire.select(((F.unix_micros("broker_ts") - F.unix_micros(ts)) / 1e6).alias("late")) \
               .where(F.col("late").isNotNull())
    bucket = F.when(F.col("late") < 0, F.lit("negative"))
    for name, upper in LATENESS_BUCKETS:
        bucket = bucket.when(F.col("late") < upper, F.lit(name))
    bucket = bucket.otherwise(F.lit("day_or_more"))
    return (late.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("messages"), F.max("late").alias("max_seconds")))

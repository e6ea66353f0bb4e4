"""Streaming jobs: the live counts and the other continuous views of the topic.

Every job reads its source as a stream with a fixed schema, keeps offsets
and state in a checkpoint folder so a restart continues where it stopped,
and writes through an idempotent sink.  Every view of the topic takes a
``Topic``, which names the source, its format and options, and the trigger.
By default a view reads everything landed so far and returns what its sink
holds.  With another trigger it keeps running (``spark.streams.active`` has the
query) and the returned table shows what its sink holds when it is read.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.functions.geo import valid_coordinates
from skyledger.functions.wire import decode_reports, parse_time, to_reports
from skyledger.operators.country import place_index, with_country
from skyledger.operators.nearest import PlaceIndex
from skyledger.plans.countries import rank_top
from skyledger.plans.messages import quarantine_reason
from skyledger.session import ensure_utc, new_work_dir, path_exists
from skyledger.sources import POSITION_COLUMNS, read_country_names, table_path
from skyledger.sources.topic import read_messages_stream
from skyledger.streaming.sinks import KeyedLogSink, KeyedStore, ReplaceSink, read_current, read_latest_batch, read_log

@dataclass(frozen=True)
class Topic:
    """Where a live view reads topic records, and when it does so.

    ``path`` is a folder of landed records; without it, a view reads the
    ``messages`` table of its data folder.  For a broker set ``fmt="kafka"`` and
    its ``options``.  ``trigger`` has the arguments of ``DataStreamWriter.trigger``.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    trigger: dict = field(default_factory=lambda: {"availableNow": True})

    def records(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The undecoded records as a stream."""
        ensure_utc(spark)
        path = None if self.fmt == "kafka" else stream_source_path(spark, self.path or table_path(data_dir, "messages"))
        return read_messages_stream(spark, path, fmt=self.fmt, options=self.options)

    def reports(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The decoded reports as a stream, with partition and offset."""
        return decode_reports(self.records(spark, data_dir), keep=["partition", "offset"])

    def run(self, writer: DataStreamWriter) -> None:
        """Start a view; wait for its end if it has one."""
        query = writer.trigger(**self.trigger).start()
        if "availableNow" in self.trigger or "once" in self.trigger:
            query.awaitTermination()


LANDED = Topic()
COUNT_SCHEMA = "_id string, Country string, Count bigint"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single landed file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def _writer(df: DataFrame, mode: str, checkpoint: str, available_now: bool = False) -> DataStreamWriter:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _landed(spark: SparkSession, target: str, schema: str | StructType) -> DataFrame:
    """What an append-only view has written so far."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of decoded reports with partition and offset.

    Columns: partition, offset, Tag, To, From, Timestamp (text), Lat, Lon, Alt.
    """
    ensure_utc(spark)
    path = stream_source_path(spark, source) if fmt != "kafka" else None
    raw = read_messages_stream(spark, path, fmt=fmt, options=options,
                               max_files_per_trigger=max_files_per_trigger)
    return decode_reports(raw, keep=["partition", "offset"])


def _checked(wire: DataFrame, on_invalid: str) -> DataFrame:
    """Keep reports with usable coordinates, or stop the query on the first bad one."""
    ok = valid_coordinates("Lat", "Lon")
    if on_invalid == "fail":
        return wire.withColumn("_ok", F.when(ok, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("invalid report at partition "), F.col("partition").cast("string"),
                     F.lit(" offset "), F.col("offset").cast("string"))))).where("_ok").drop("_ok")
    return wire.where(ok)


def country_counts_stream(wire: DataFrame, index: PlaceIndex, on_invalid: str = "drop",
                          tag: str = "Tag") -> DataFrame:
    """Running distinct flights per country from a stream of reports (update mode).

    Pairs (tag, country) are deduplicated in state that never expires, so a
    resent or late report changes nothing; each batch emits the new totals of
    the countries that changed.
    """
    located = with_country(_checked(wire, on_invalid), index, lat="Lat", lon="Lon", country="Country")
    pairs = located.select(F.col(tag).alias("tag"), "Country").dropDuplicates(["tag", "Country"])
    return (pairs.groupBy("Country").agg(F.count(F.lit(1)).alias("Count"))
            .select(F.col("Country").alias("_id"), "Country", "Count"))


def start_live_country_counts(spark: SparkSession, source: str, places_dir: str, checkpoint: str, target: str | KeyedStore,
                              fmt: str = "parquet", options: dict | None = None, on_invalid: str = "drop",
                              available_now: bool = True, echo: bool = False) -> StreamingQuery:
    """Start the live country counts: topic in, keyed upserts by country out."""
    counts = country_counts_stream(message_stream(spark, source, fmt, options), place_index(spark, places_dir),
                                   on_invalid)
    return _writer(counts, "update", checkpoint, available_now) \
        .foreachBatch(KeyedLogSink(target, echo=echo, keys=["_id"])).start()


def _live_counts(spark: SparkSession, data_dir: str, checkpoint: str, sink: KeyedLogSink, on_invalid: str, topic: Topic) -> None:
    counts = country_counts_stream(topic.reports(spark, data_dir), place_index(spark, data_dir), on_invalid)
    topic.run(_writer(counts, "update", checkpoint).foreachBatch(sink))


def live_country_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                        target: str | KeyedStore | None = None, on_invalid: str = "drop",
                        topic: Topic = LANDED) -> DataFrame:
    """Live distinct flights per country from the topic, upserted by country into a folder or a document store."""
    checkpoint = checkpoint or new_work_dir(spark, "live-counts-ckpt")
    target = target or new_work_dir(spark, "live-counts")
    _live_counts(spark, data_dir, checkpoint, KeyedLogSink(target, keys=["_id"]), on_invalid, topic)
    return read_current(spark, target, COUNT_SCHEMA, ["_id"]).select("_id", "Country", "Count")


def console_count_updates(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                          target: str | None = None, topic: Topic = LANDED) -> DataFrame:
    """Print each micro-batch of changed live counts; return the landed update log."""
    checkpoint = checkpoint or new_work_dir(spark, "console-counts-ckpt")
    target = target or new_work_dir(spark, "console-counts")
    _live_counts(spark, data_dir, checkpoint, KeyedLogSink(target, echo=True, keys=["_id"]), "drop", topic)
    return read_log(spark, target, COUNT_SCHEMA).select("batch_id", "_id", "Country", "Count")


def enriched_position_log(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                          target: str | None = None,
                          topic: Topic = LANDED) -> DataFrame:
    """Append every topic record, decoded and tagged with its country, to a position log."""
    checkpoint = checkpoint or new_work_dir(spark, "position-log-ckpt")
    target = target or new_work_dir(spark, "position-log")
    wire = topic.reports(spark, data_dir)
    enriched = with_country(wire, place_index(spark, data_dir), lat="Lat", lon="Lon", country="Country") \
        .select("Tag", "To", "From", "Timestamp", "Lat", "Lon", "Alt", "Country")
    topic.run(_writer(enriched, "append", checkpoint).format("parquet").option("path", target))
    return _landed(spark, target, enriched.schema)


def history_counts_incremental(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                               target: str | None = None, source: str | None = None) -> DataFrame:
    """Country counts over history files as they arrive; equals the batch counts."""
    ensure_utc(spark)
    checkpoint = checkpoint or new_work_dir(spark, "history-counts-ckpt")
    target = target or new_work_dir(spark, "history-counts")
    path = stream_source_path(spark, source or table_path(data_dir, "positions"))
    schema = spark.read.parquet(table_path(data_dir, "positions")).select(*POSITION_COLUMNS).schema
    rows = spark.readStream.schema(schema).parquet(path).select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.col("tag").alias("Tag"), F.col("lat").alias("Lat"), F.col("lon").alias("Lon"))
    counts = country_counts_stream(rows, place_index(spark, data_dir))
    _run(_writer(counts, "update", checkpoint, True).foreachBatch(KeyedLogSink(target, keys=["_id"])).start())
    return read_current(spark, target, COUNT_SCHEMA, ["_id"]).select("_id", "Country", "Count")


def _located_valid(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    wire = topic.reports(spark, data_dir)
    return with_country(wire.where(valid_coordinates("Lat", "Lon")), place_index(spark, data_dir),
                        lat="Lat", lon="Lon", country="country")


def stream_new_visits(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                      target: str | None = None,
                      topic: Topic = LANDED) -> DataFrame:
    """Append-only log of each (flight, country) pair the first time it is seen."""
    checkpoint = checkpoint or new_work_dir(spark, "new-visits-ckpt")
    target = target or new_work_dir(spark, "new-visits")
    visits = _located_valid(spark, data_dir, topic).select(F.col("Tag").alias("tag"), "country") \
        .dropDuplicates(["tag", "country"])
    topic.run(_writer(visits, "append", checkpoint).format("parquet").option("path", target))
    return _landed(spark, target, "tag string, country string")


def stream_latest_positions(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                            target: str | None = None,
                            topic: Topic = LANDED) -> DataFrame:
    """Latest known position and country of every flight, upserted by tag."""
    checkpoint = checkpoint or new_work_dir(spark, "latest-ckpt")
    target = target or new_work_dir(spark, "latest")
    located = _located_valid(spark, data_dir, topic).withColumn("ts", parse_time(F.col("Timestamp"))) \
        .where(F.col("ts").isNotNull())
    latest = (located.groupBy(F.col("Tag").alias("tag"))
              .agg(F.max(F.struct("ts", "partition", "offset", F.col("Lat").alias("lat"),
                                  F.col("Lon").alias("lon"), F.col("Alt").alias("alt"),
                                  "country")).alias("r"))
              .select("tag", "r.ts", "r.lat", "r.lon", "r.alt", "r.country"))
    topic.run(_writer(latest, "update", checkpoint).foreachBatch(KeyedLogSink(target, keys=["tag"])))
    schema = "tag string, ts timestamp, lat double, lon double, alt double, country string"
    return read_current(spark, target, schema, ["tag"])


def stream_hourly_country_traffic(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                                  target: str | None = None,
                                  topic: Topic = LANDED) -> DataFrame:
    """Running distinct flights per (report hour, country); late records always accepted."""
    checkpoint = checkpoint or new_work_dir(spark, "hourly-ckpt")
    target = target or new_work_dir(spark, "hourly")
    located = _located_valid(spark, data_dir, topic).withColumn("ts", parse_time(F.col("Timestamp"))) \
        .where(F.col("ts").isNotNull())
    visits = located.select(F.date_trunc("hour", "ts").alias("window_start"), "country",
                            F.col("Tag").alias("tag")).dropDuplicates(["window_start", "country", "tag"])
    counts = visits.groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("flights"))
    topic.run(_writer(counts, "update", checkpoint).foreachBatch(KeyedLogSink(target, keys=["window_start", "country"])))
    schema = "window_start timestamp, country string, flights bigint"
    return read_current(spark, target, schema, ["window_start", "country"])


def stream_late_reports(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                        target: str | KeyedStore | None = None, delay_minutes: float = 10.0,
                        topic: Topic = LANDED) -> DataFrame:
    """Live count, per hour of arrival, of records that reached the broker more than ``delay_minutes`` after their report time.

    Resent records count again, and none is too late to count.  The state has one row per hour.
    """
    checkpoint = checkpoint or new_work_dir(spark, "late-reports-ckpt")
    target = target or new_work_dir(spark, "late-reports")
    wire = decode_reports(topic.records(spark, data_dir), keep=["timestamp"])
    delay = F.unix_micros("broker_ts") - F.unix_micros(parse_time(F.col("Timestamp")))
    counts = (wire.where(delay > round(delay_minutes * 60_000_000)).groupBy(F.date_trunc("hour", "broker_ts").alias("window_start"))
              .agg(F.count("*").alias("late_records")))
    topic.run(_writer(counts, "update", checkpoint).foreachBatch(KeyedLogSink(target, keys=["window_start"])))
    return read_current(spark, target, "window_start timestamp, late_records bigint", ["window_start"])


def stream_watermarked_traffic(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                               target: str | None = None, lateness: str = "2 hours",
                               topic: Topic = LANDED) -> DataFrame:
    """Per-country hourly flights with a lateness cutoff, so windows close and state stays bounded.

    Records later than the cutoff behind the newest report time are dropped;
    each closed window is appended once.  Windows still open when the run ends
    aren't in the result; the next run on the same checkpoint carries them on.
    """
    checkpoint = checkpoint or new_work_dir(spark, "watermarked-ckpt")
    target = target or new_work_dir(spark, "watermarked")
    located = _located_valid(spark, data_dir, topic).withColumn("ts", parse_time(F.col("Timestamp"))) \
        .where(F.col("ts").isNotNull())
    visits = (located.withWatermark("ts", lateness).select(F.window("ts", "1 hour").alias("w"), "country", F.col("Tag").alias("tag"))
              .dropDuplicates(["w", "country", "tag"]))
    counts = (visits.groupBy("w", "country").agg(F.count(F.lit(1)).alias("flights"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country", "flights"))
    topic.run(_writer(counts, "append", checkpoint).format("parquet").option("path", target))
    return _landed(spark, target, "window_start timestamp, window_end timestamp, country string, flights bigint")


class _DecodeSplitSink:
    """Land valid typed reports and quarantined records of each batch, idempotently."""

    def __init__(self, typed: str, quarantine: str):
        self.typed, self.quarantine = typed, quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        wire = decode_reports(batch, keep=["partition", "offset"])
        typed = to_reports(wire.where(valid_coordinates("Lat", "Lon")), keep=["partition", "offset"]) \
            .drop("ts_text")
        typed.write.mode("overwrite").parquet(f"{self.typed}/batch_id={batch_id}")
        quarantine_reason(batch).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        batch.unpersist()


def stream_decode_messages(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           target: str | None = None, quarantine: str | None = None,
                           topic: Topic = LANDED) -> DataFrame:
    """Decode the topic into a typed report table; unusable records go to a quarantine."""
    ensure_utc(spark)
    checkpoint = checkpoint or new_work_dir(spark, "decode-ckpt")
    target = target or new_work_dir(spark, "decoded")
    quarantine = quarantine or new_work_dir(spark, "quarantine")
    raw = topic.records(spark, data_dir)
    topic.run(_writer(raw, "append", checkpoint).foreachBatch(_DecodeSplitSink(target, quarantine)))
    schema = ("partition int, offset bigint, tag string, destination string, origin string, ts timestamp, "
              "lat double, lon double, alt double")
    return read_log(spark, target, schema).drop("batch_id")


def stream_unique_reports(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                          target: str | None = None,
                          topic: Topic = LANDED) -> DataFrame:
    """Pass each distinct valid report once, dropping resent records."""
    checkpoint = checkpoint or new_work_dir(spark, "unique-ckpt")
    target = target or new_work_dir(spark, "unique")
    wire = topic.reports(spark, data_dir).where(valid_coordinates("Lat", "Lon"))
    cols = ["Tag", "To", "From", "Timestamp", "Lat", "Lon", "Alt"]
    unique = wire.select(*cols).dropDuplicates(cols).select(
        F.col("Tag").alias("tag"), F.col("To").alias("destination"), F.col("From").alias("origin"),
        F.col("Timestamp").alias("ts_text"), F.col("Lat").alias("lat"), F.col("Lon").alias("lon"),
        F.col("Alt").alias("alt"))
    topic.run(_writer(unique, "append", checkpoint).format("parquet").option("path", target))
    return _landed(spark, target, unique.schema)


CROSSING_STATE = "last_ts long, last_country string, crossings long, reports long"
CROSSING_OUT = "tag string, crossings long, reports long, last_country string, last_ts timestamp"


def _count_crossings(key, batches, state: GroupState):
    """Per call sign: walk this batch's reports in time order after the stored last one."""
    if state.exists:
        last_ts, last_country, crossings, reports = state.get
    else:
        last_ts, last_country, crossings, reports = None, None, 0, 0
    pdf = pd.concat(list(batches)).sort_values(["ts_us", "partition", "offset"])  # large groups come in several parts
    country = pdf["country"].fillna("\0").to_numpy()  # a country without a code is a country too
    before = country[:1] if last_country is None else [last_country]
    crossings += int((country != np.concatenate((before, country[:-1]))).sum())
    last_country, last_ts, reports = country[-1], int(pdf["ts_us"].iloc[-1]), reports + len(pdf)
    state.update((last_ts, last_country, crossings, reports))
    yield pd.DataFrame({"tag": [key[0]], "crossings": [crossings], "reports": [reports],
                        "last_country": [None if last_country == "\0" else last_country],
                        "last_ts": [pd.to_datetime(last_ts, unit="us", utc=True) if last_ts is not None else None]})


def stream_border_crossings(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                            target: str | None = None,
                            topic: Topic = LANDED) -> DataFrame:
    """Live count of moves between countries per flight, in arrival order within each batch.

    A custom stateful operator: per call sign the state keeps the last
    country, and each new report in a different country adds a crossing.
    """
    checkpoint = checkpoint or new_work_dir(spark, "crossings-ckpt")
    target = target or new_work_dir(spark, "crossings")
    located = _located_valid(spark, data_dir, topic).withColumn("ts", parse_time(F.col("Timestamp"))) \
        .where(F.col("ts").isNotNull()) \
        .select(F.col("Tag").alias("tag"), F.unix_micros("ts").alias("ts_us"), "partition", "offset", "country")
    # Executors may not have this package installed: ship the state function by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = located.groupBy("tag").applyInPandasWithState(
        _count_crossings, CROSSING_OUT, CROSSING_STATE, "update", GroupStateTimeout.NoTimeout)
    topic.run(_writer(out, "update", checkpoint).foreachBatch(KeyedLogSink(target, keys=["tag"])))
    return read_current(spark, target, CROSSING_OUT, ["tag"])


def stream_flight_sessions(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           target: str | None = None, gap: str = "30 minutes",
                           lateness: str = "2 hours",
                           topic: Topic = LANDED) -> DataFrame:
    """Live split of each call sign's reports into flights separated by pauses of the gap.

    Session windows close once the watermark passes them; each closed
    session is appended once.  Sessions still open when the run ends aren't in
    the result; the next run on the same checkpoint carries them on.
    """
    checkpoint = checkpoint or new_work_dir(spark, "sessions-ckpt")
    target = target or new_work_dir(spark, "sessions")
    wire = topic.reports(spark, data_dir)
    timed = wire.withColumn("ts", parse_time(F.col("Timestamp"))).where(F.col("ts").isNotNull())
    sessions = (timed.withWatermark("ts", lateness)
                .groupBy(F.col("Tag").alias("tag"), F.session_window("ts", gap).alias("s"))
                .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("reports"))
                .select("tag", "start_ts", "end_ts", "reports"))
    # A call sign that many aircraft share becomes few sessions before it is shuffled.
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        topic.run(_writer(sessions, "append", checkpoint).format("parquet").option("path", target))
    finally:
        spark.conf.set(setting, before)
    return _landed(spark, target, "tag string, start_ts timestamp, end_ts timestamp, reports bigint")


def stream_chart_feed(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                      target: str | None = None, source: str | None = None) -> DataFrame:
    """Keep the named chart feed current while count updates stream in."""
    ensure_utc(spark)
    checkpoint = checkpoint or new_work_dir(spark, "chart-ckpt")
    target = target or new_work_dir(spark, "chart")
    path = stream_source_path(spark, source or table_path(data_dir, "count_updates"))
    updates = spark.readStream.schema("batch_id bigint, _id string, Country string, Count bigint").parquet(path)
    current = (updates.groupBy("_id").agg(F.max(F.struct("batch_id", "Country", "Count")).alias("r"))
               .select("_id", F.col("r.Country").alias("Country"), F.col("r.Count").alias("Count")))
    names = read_country_names(spark, data_dir)

    def named(batch: DataFrame) -> DataFrame:
        return (batch.join(F.broadcast(names.select(F.col("country").alias("_c"), "name")),
                           F.col("Country") == F.col("_c"), "left")
                .select("_id", F.coalesce("name", "Country").alias("id"), F.col("Count").alias("datum")))

    _run(_writer(current, "update", checkpoint, True).foreachBatch(KeyedLogSink(target, transform=named, keys=["_id"])).start())
    return read_current(spark, target, "_id string, id string, datum bigint", ["_id"]).select("id", "datum")


def stream_top_countries(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                         target: str | None = None, k: int = 10,
                         topic: Topic = LANDED) -> DataFrame:
    """Running top k countries by distinct flights, the whole output replaced each batch."""
    checkpoint = checkpoint or new_work_dir(spark, "top-ckpt")
    target = target or new_work_dir(spark, "top")
    counts = country_counts_stream(topic.reports(spark, data_dir),
                                   place_index(spark, data_dir))
    ranked = ReplaceSink(target, transform=lambda b: rank_top(
        b.select(F.col("Country").alias("country"), F.col("Count").alias("flights")), k))
    topic.run(_writer(counts, "complete", checkpoint).foreachBatch(ranked))
    return read_latest_batch(spark, target, "rank int, country string, flights bigint")


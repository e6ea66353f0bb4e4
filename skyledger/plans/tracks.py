"""Per-flight track analytics: each report next to its predecessor.

Reports of one call sign are ordered by (timestamp, position_id).  The
predecessor comes from ``operators.sequence``, which keeps a call sign with a
huge share of the rows balanced across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.functions.geo import great_circle_km, valid_coordinates
from skyledger.operators.graph import connected_components
from skyledger.operators.sequence import running_sum, with_previous
from skyledger.plans.common import located_positions, positions

ORDER = ["timestamp", "position_id"]


def hour() -> Column:
    """Chunk of a report in its call sign's sequence; a call sign that many aircraft share has many."""
    return F.date_trunc("hour", "timestamp")


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1e6


def _moved():
    """Whether a report has a predecessor over another country; a missing code is a country like any other."""
    return F.col("prev_timestamp").isNotNull() & ~F.col("prev_country").eqNullSafe(F.col("country"))


def _located_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    located = located_positions(spark, data_dir, timed=True)
    return with_previous(located.select("tag", "position_id", "timestamp", "country"),
                         "tag", ORDER, ["country", "timestamp"], hour())


def border_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between countries along each flight, counted per ordered country pair."""
    moves = _located_sequence(spark, data_dir).where(_moved())
    moves = moves.select(F.col("prev_country").alias("from_country"), F.col("country").alias("to_country"), "tag")
    per_flight = moves.groupBy("from_country", "to_country", "tag").agg(F.count(F.lit(1)).alias("n"))
    return (per_flight.groupBy("from_country", "to_country")
            .agg(F.sum("n").cast("bigint").alias("crossings"), F.count(F.lit(1)).alias("flights")))


def flight_country_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries each flight was seen over, in time order, repeats collapsed."""
    seq = _located_sequence(spark, data_dir)
    heads = seq.where(F.col("prev_timestamp").isNull() | _moved())
    runs = (heads.groupBy("tag")
            .agg(F.array_sort(F.collect_list(F.struct("timestamp", "position_id", "country"))).alias("runs")))
    counts = seq.groupBy("tag").agg(F.count(F.lit(1)).alias("reports"))
    out = runs.join(counts, runs["tag"].eqNullSafe(counts["tag"]))
    return out.select(runs["tag"], F.transform("runs", lambda r: r["country"]).alias("countries"), "reports")


def country_dwell_time(spark: SparkSession, data_dir: str, max_gap_seconds: float = 900.0) -> DataFrame:
    """Time each flight spent over each country, summed over short same-country gaps."""
    seq = _located_sequence(spark, data_dir)
    gap = _seconds_between("timestamp", "prev_timestamp")
    add = F.when(F.col("prev_country").eqNullSafe(F.col("country")) & (gap <= max_gap_seconds), gap).otherwise(0.0)
    return seq.groupBy("tag", "country").agg(F.sum(add).cast("double").alias("dwell_seconds"))


def country_crossing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of countries linked, directly or through others, by flights crossing between them."""
    seq = _located_sequence(spark, data_dir)
    name = lambda c: F.coalesce(c, F.lit("\0"))  # vertices need a name; this one stands for a missing code
    edges = seq.where(_moved()).select(name("prev_country").alias("src"), name("country").alias("dst")).distinct()
    found = connected_components(seq.select(name("country").alias("id")).distinct(), edges)
    return found.select(F.nullif("id", F.lit("\0")).alias("country"), F.nullif("component", F.lit("\0")).alias("component"))


def flight_track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: reports, valid reports, time span, altitude range and path length."""
    pos = positions(spark, data_dir)
    alt_ok = F.col("alt").isNotNull() & ~F.isnan("alt")
    base = pos.groupBy("tag").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(valid_coordinates(), 1).otherwise(0)).cast("bigint").alias("valid_reports"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.min(F.when(alt_ok, F.col("alt"))).alias("min_alt"),
        F.max(F.when(alt_ok, F.col("alt"))).alias("max_alt"))
    track = pos.where(valid_coordinates() & F.col("timestamp").isNotNull()) \
               .select("tag", "position_id", "timestamp", "lat", "lon")
    legs = with_previous(track, "tag", ORDER, ["lat", "lon"], hour())
    leg_km = F.when(F.col("prev_lat").isNotNull(), great_circle_km("prev_lat", "prev_lon", "lat", "lon"))
    path = legs.groupBy(F.col("tag").alias("ptag")).agg(F.coalesce(F.sum(leg_km), F.lit(0.0)).alias("path_km"))
    out = base.join(path, base["tag"].eqNullSafe(path["ptag"]), "left")
    return out.select("tag", "reports", "valid_reports", "first_ts", "last_ts", "min_alt", "max_alt",
                      F.coalesce("path_km", F.lit(0.0)).alias("path_km"))


def flight_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Split each call sign's reports into flights at pauses longer than the gap."""
    timed = positions(spark, data_dir).where(F.col("timestamp").isNotNull()) \
                                      .select("tag", "position_id", "timestamp")
    seq = with_previous(timed, "tag", ORDER, ["timestamp"], hour())
    starts = seq.withColumn("_start", F.when(
        F.col("prev_timestamp").isNull()
        | (_seconds_between("timestamp", "prev_timestamp") > gap_minutes * 60), 1).otherwise(0))
    numbered = running_sum(starts, "tag", ORDER, "_start", "session", hour())
    return (numbered.groupBy("tag", F.col("session").cast("int").alias("session"))
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                 F.count(F.lit(1)).alias("reports")))


def speed_outliers(spark: SparkSession, data_dir: str, max_kmh: float = 1500.0) -> DataFrame:
    """Reports implying an impossible ground speed from the same flight's previous report."""
    track = positions(spark, data_dir).where(valid_coordinates() & F.col("timestamp").isNotNull()) \
        .select("tag", "position_id", "timestamp", "lat", "lon")
    legs = with_previous(track, "tag", ORDER, ["position_id", "timestamp", "lat", "lon"], hour())
    gap = _seconds_between("timestamp", "prev_timestamp")
    speed = great_circle_km("prev_lat", "prev_lon", "lat", "lon") / (F.col("gap_seconds") / 3600.0)
    legs = legs.where(F.col("prev_timestamp").isNotNull()).withColumn("gap_seconds", gap) \
               .where(F.col("gap_seconds") > 0).withColumn("speed_kmh", speed)
    return legs.where(F.col("speed_kmh") > max_kmh).select(
        "position_id", "prev_position_id", "tag", "gap_seconds", "speed_kmh")


def altitude_anomalies(spark: SparkSession, data_dir: str, max_alt: float = 60000.0,
                       max_rate_ft_min: float = 10000.0) -> DataFrame:
    """Reports with an altitude out of range or changing implausibly fast."""
    rows = positions(spark, data_dir).where(
        F.col("timestamp").isNotNull() & F.col("alt").isNotNull() & ~F.isnan("alt")) \
        .select("tag", "position_id", "timestamp", "alt")
    seq = with_previous(rows, "tag", ORDER, ["timestamp", "alt"], hour())
    gap_min = _seconds_between("timestamp", "prev_timestamp") / 60.0
    rate = F.when(F.col("prev_timestamp").isNotNull() & (gap_min > 0),
                  F.abs(F.col("alt") - F.col("prev_alt")) / gap_min)
    seq = seq.withColumn("rate_ft_min", rate)
    reason = (F.when((F.col("alt") < 0) | (F.col("alt") > max_alt), F.lit("out_of_range"))
              .when(F.col("rate_ft_min") > max_rate_ft_min, F.lit("rate")))
    return (seq.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("position_id", "tag", "alt", "reason", "rate_ft_min"))

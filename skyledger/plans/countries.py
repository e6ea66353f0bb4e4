"""Per-country flight counts over the stored history.

The central measure: a flight (call sign) counts once in every country over
which it was seen.  Counting deduplicates (tag, country) pairs first, with
map-side partial aggregation, so a call sign with a huge number of reports
never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from skyledger.plans.common import approx_distinct_tags, distinct_tags, located_positions


def flights_per_country(located: DataFrame, country: str = "country", tag: str = "tag") -> DataFrame:
    """(country, flights): distinct tags per country, null tag counted once."""
    visits = located.select(tag, country).dropDuplicates([tag, country])
    return visits.groupBy(country).agg(F.count(F.lit(1)).alias("flights"))


def history_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights seen over each country across the whole stored history."""
    return flights_per_country(located_positions(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most distinct flights (ties by country code)."""
    counts = history_country_counts(spark, data_dir)
    return rank_top(counts, k)


def rank_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """rank 1..k by flights descending, ties by country ascending.

    The input has one row per country, a small, bounded table.
    """
    top = counts.orderBy(F.col("flights").desc(), F.col("country").asc()).limit(k)
    w = Window.orderBy(F.col("flights").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "flights")


def approx_flights_per_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct flights per country (within a few percent)."""
    located = located_positions(spark, data_dir)
    return located.groupBy("country").agg(approx_distinct_tags("tag", rsd).alias("flights_est"))


def approx_altitude_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 altitude of reports over each country."""
    located = located_positions(spark, data_dir).where(F.col("alt").isNotNull() & ~F.isnan("alt"))
    q = F.percentile_approx("alt", [0.5, 0.9, 0.99], accuracy)
    return (located.groupBy("country")
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
            .select("country", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def altitude_band_flights(spark: SparkSession, data_dir: str, band_ft: int = 10000) -> DataFrame:
    """Distinct flights and reports over each country per altitude band."""
    located = located_positions(spark, data_dir).where(F.col("alt").isNotNull() & ~F.isnan("alt"))
    band = (F.floor(F.col("alt") / band_ft) * band_ft).cast("bigint")
    return (located.withColumn("band", band).groupBy("country", "band")
            .agg(distinct_tags("tag").alias("flights"), F.count(F.lit(1)).alias("reports")))


def daily_flights_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights and reports per (UTC report day, country)."""
    located = located_positions(spark, data_dir, timed=True)
    return (located.withColumn("day", F.to_date("timestamp")).groupBy("day", "country")
            .agg(distinct_tags("tag").alias("flights"), F.count(F.lit(1)).alias("reports")))


def insert_time(position_id: str = "position_id") -> Column:
    """When a report was stored: the seconds in the first eight hexadecimal digits of its id; null without them."""
    digits = F.substring(position_id, 1, 8)
    return F.when(digits.rlike("^[0-9A-Fa-f]{8}$"), F.timestamp_seconds(F.conv(digits, 16, 10).cast("bigint")))


def restate_daily(reports: DataFrame) -> DataFrame:
    """Running flights and reports per (day, country) as of each day on which reports were stored.

    ``reports`` has day, country, tag, as_of.  A tag counts from the first day on
    which the store had it, so exact distinct counts become a running sum.  Only
    (day, country, tag, as_of) groups are shuffled, and no window holds more
    rows than there are storing days.
    """
    stored = reports.groupBy("day", "country", "tag", "as_of").agg(F.count("*").alias("reports"))
    first = F.row_number().over(Window.partitionBy("day", "country", "tag").orderBy("as_of")) == 1
    daily = (stored.withColumn("flights", first.cast("bigint")).groupBy("day", "country", "as_of")
             .agg(F.sum("flights").alias("flights"), F.sum("reports").alias("reports")))
    so_far = Window.partitionBy("day", "country").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "country", "as_of", *(F.sum(c).over(so_far).alias(c) for c in ("flights", "reports")))


def restated_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's flights per country grew as late reports were stored; shows when a daily figure is final."""
    located = located_positions(spark, data_dir, timed=True).withColumn("as_of", F.to_date(insert_time())).where("as_of IS NOT NULL")
    return restate_daily(located.select(F.to_date("timestamp").alias("day"), "country", "tag", "as_of"))


def hourly_flights_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights and reports per (one-hour tumbling window, country)."""
    located = located_positions(spark, data_dir, timed=True)
    return (located.withColumn("window_start", F.date_trunc("hour", "timestamp"))
            .groupBy("window_start", "country")
            .agg(distinct_tags("tag").alias("flights"), F.count(F.lit(1)).alias("reports")))


def sliding_flights_per_country(spark: SparkSession, data_dir: str, width: str = "10 minutes",
                                slide: str = "5 minutes") -> DataFrame:
    """Distinct flights per country in sliding windows of report time."""
    located = located_positions(spark, data_dir, timed=True)
    return (located.groupBy(F.window("timestamp", width, slide).alias("w"), "country")
            .agg(distinct_tags("tag").alias("flights"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "country", "flights"))


def visit_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time each flight was seen over each country, with report counts."""
    located = located_positions(spark, data_dir, timed=True)
    return (located.groupBy("tag", "country")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("reports")))


def country_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far reports assigned to each country lie from their nearest populated place."""
    located = located_positions(spark, data_dir)
    return (located.groupBy("country")
            .agg(F.count(F.lit(1)).alias("reports"), F.avg("distance_km").alias("mean_km"),
                 F.max("distance_km").alias("max_km")))


def first_entry_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first report (smallest time, then id) seen over each country."""
    located = located_positions(spark, data_dir, timed=True)
    first = F.min_by(F.struct("tag", "position_id", "timestamp"), F.struct("timestamp", "position_id"))
    return (located.groupBy("country").agg(first.alias("f"))
            .select("country", "f.tag", "f.position_id", "f.timestamp"))


def country_track_extract(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Every valid stored report over one country (default: the busiest by reports)."""
    located = located_positions(spark, data_dir)
    if country is None:
        busiest = (located.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), F.col("country").asc()).limit(1))
        chosen = busiest.select("country").scalar()
    else:
        chosen = F.lit(country)
    return (located.where(F.col("country") == chosen)
            .select("position_id", "tag", "timestamp", "lat", "lon", "alt"))


def route_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries overflown on each (origin, destination) route, sorted by code point."""
    located = located_positions(spark, data_dir)
    routed = located.where(F.col("from").isNotNull() & (F.col("from") != "")
                           & F.col("to").isNotNull() & (F.col("to") != ""))
    pairs = routed.select(F.col("from").alias("origin"), F.col("to").alias("destination"), "country") \
                  .dropDuplicates(["origin", "destination", "country"])
    # collect_list skips nulls; wrapping each code keeps a null code as an element.
    return (pairs.groupBy("origin", "destination")
            .agg(F.array_sort(F.transform(F.collect_list(F.struct("country")), lambda c: c["country"]))
                 .alias("countries"),
                 F.count(F.lit(1)).alias("country_count")))


def country_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unordered pair of countries, the flights seen over both.

    Built from the distinct (tag, country) visits, so each tag contributes at
    most one row per country; the pairing is bounded by the number of
    countries, not by the number of reports.
    """
    visits = located_positions(spark, data_dir).select("tag", "country").dropDuplicates(["tag", "country"])
    a = visits.select(F.col("tag").alias("ta"), F.col("country").alias("country_a"))
    b = visits.select(F.col("tag").alias("tb"), F.col("country").alias("country_b"))
    pairs = a.join(b, a["ta"].eqNullSafe(b["tb"]) & (a["country_a"] < b["country_b"]))
    return pairs.groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("flights"))


def latest_position_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored report of each flight, with its country."""
    from skyledger.operators.country import place_index, with_country
    from skyledger.plans.common import positions
    timed = positions(spark, data_dir).where(F.col("timestamp").isNotNull())
    latest = (timed.groupBy("tag")
              .agg(F.max_by(F.struct("position_id", "timestamp", "lat", "lon", "alt"),
                            F.struct("timestamp", "position_id")).alias("r"))
              .select("tag", "r.position_id", "r.timestamp", "r.lat", "r.lon", "r.alt"))
    return with_country(latest, place_index(spark, data_dir))

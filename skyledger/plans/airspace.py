"""Where the sky is crowded: close encounters of flights, and each country's busiest moment."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger import EARTH_RADIUS_KM
from skyledger.functions.geo import chord_to_km, unit_vector, valid_coordinates
from skyledger.operators.sequence import running_sum, with_previous
from skyledger.plans.common import located_positions, positions
from skyledger.plans.tracks import ORDER, hour


def call_sign(tag: str | Column = "tag") -> Column:
    """A tag without blanks around it and with letters a to z in upper case; all else stays."""
    return F.translate(F.trim(tag), ascii_lowercase, ascii_uppercase)


def cells_within(at: Column, reach: float, width: float) -> Column:
    """Numbers of all cells of an axis that hold something within ``reach`` of ``at``."""
    return F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width))


def close_pairs(reports: DataFrame, km: float, seconds: float, feet: float) -> DataFrame:
    """Pairs of reports (a, b) of different flights that are near each other in space and time.

    ``reports`` has flight, timestamp, lat, lon, alt.  Space is cut into cubes of
    four times the distance, time into stretches of four times the gap.  A report
    stays in its own cell as ``a`` and is copied into every cell within reach as
    ``b``, on average fewer than six.  So an equi-join on the cell finds each pair
    exactly once, and an airport's traffic is spread over many short stretches.
    """
    x, y, z = unit_vector("lat", "lon")
    reach = km / EARTH_RADIUS_KM * (1 + 1e-9)  # straight lines are shorter than arcs
    axes = {"cx": ("x", reach), "cy": ("y", reach), "cz": ("z", reach), "ct": ("t", seconds)}
    points = reports.select("flight", "timestamp", "alt", x.alias("x"), y.alias("y"), z.alias("z"),
                            (F.unix_micros("timestamp") / 1e6).alias("t"))
    row = F.struct("flight", "timestamp", "alt", "x", "y", "z")
    own = points.select(row.alias("a"), *(F.floor(F.col(c) / (4 * r)).alias(cell) for cell, (c, r) in axes.items()))
    near = points.select(row.alias("b"), "x", "y", "z", "t")
    for cell, (c, r) in axes.items():
        near = near.withColumn(cell, F.explode(cells_within(F.col(c), r, 4 * r)))
    chord = F.sqrt(sum((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in "xyz"))
    gap = F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp"))
    return (own.join(near.select("b", *axes), list(axes)).where(F.col("a.flight") < F.col("b.flight"))
            .where((gap <= int(seconds * 1e6)) & (F.abs(F.col("a.alt") - F.col("b.alt")) < feet))
            .select("a", "b", chord_to_km(chord).alias("km")).where(F.col("km") <= km))


def close_encounters(spark: SparkSession, data_dir: str, km: float = 9.26, seconds: float = 10.0, feet: float = 1000.0) -> DataFrame:
    """Pairs of flights that came within five nautical miles and 1,000 feet of each other at nearly the same time.

    Per pair: how many pairs of reports show it, the smallest distance, and the
    first time.  Reports without call sign, time or altitude take no part.
    """
    usable = positions(spark, data_dir).where(valid_coordinates() & F.col("timestamp").isNotNull() & F.col("alt").isNotNull() & ~F.isnan("alt"))
    reports = usable.select(call_sign().alias("flight"), "timestamp", "lat", "lon", "alt").where("flight <> ''")
    return (close_pairs(reports, km, seconds, feet)
            .groupBy(F.col("a.flight").alias("flight_a"), F.col("b.flight").alias("flight_b"))
            .agg(F.count("*").alias("encounters"), F.min("km").alias("min_km"), F.min(F.least("a.timestamp", "b.timestamp")).alias("first_ts")))


def load_changes(reports: DataFrame, minutes: int) -> DataFrame:
    """How the number of flights over each country changes, and when: rows country, at, change.

    ``reports`` has tag, position_id, timestamp, country.  Every report counts from
    its time on for ``minutes``.  If the tag's next report comes sooner, that report
    ends the one before early: it takes 1 away now and gives back the 1 that would be taken later.
    """
    stay = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    seq = with_previous(reports, "tag", ORDER, ["country", "timestamp"], hour())
    change = lambda country, at, by: F.struct(F.col(country).alias("country"), at.alias("at"), F.lit(by).alias("change"))
    now, expiry, before = F.col("timestamp"), F.col("timestamp") + stay, F.col("prev_timestamp") + stay
    own = F.array(change("country", now, 1), change("country", expiry, -1))
    early = F.array(change("prev_country", now, -1), change("prev_country", before, 1))
    return (seq.select(F.explode(F.when(before > now, F.concat(own, early)).otherwise(own)).alias("c")).select("c.*")
            .groupBy("country", "at").agg(F.sum("change").alias("change")).where("change <> 0"))


def peak_airspace_load(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """The most flights over each country at one moment, and when that number was first reached.

    A flight is over the country of its latest report, for 15 minutes at most.  A
    running sum over all changes gives the load; it is cut into hours, so no
    country's history is one task.
    """
    reports = located_positions(spark, data_dir, timed=True).select("tag", "position_id", "timestamp", "country")
    load = running_sum(load_changes(reports, minutes), "country", ["at"], "change", "load", F.date_trunc("hour", "at"))
    peak = F.max(F.struct("load", (-F.unix_micros("at")).alias("early"))).alias("peak")
    return (load.groupBy("country").agg(peak).where("peak.load > 0")
            .select("country", F.col("peak.load").alias("peak_flights"), F.timestamp_micros(-F.col("peak.early")).alias("peak_start")))

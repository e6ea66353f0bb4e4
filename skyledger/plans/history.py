"""Stored history: replay slices, topic publishing, quality and extracts.

Replay cuts history into consecutive one-minute slices anchored at the
earliest report, with both slice bounds strict: a report at exactly
``t0 + k`` minutes (the earliest report included) falls on a boundary and is
not sent.  ``bounds="left_closed"`` keeps those rows, like Spark's
``window()``.  The anchor is a scalar subquery, so no table is joined to a
one-row table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions.geo import coordinate_problem, valid_coordinates
from skyledger.functions.wire import encode_report
from skyledger.plans.common import distinct_tags, positions, stored
from skyledger.session import new_work_dir

SLICE_MICROS = 60_000_000


def first_timestamp(pos: DataFrame) -> DataFrame:
    """One-row frame with t0, the earliest non-null report time."""
    return pos.agg(F.min("timestamp").alias("t0"))


def time_slices(pos: DataFrame, seconds: int = 60, bounds: str = "open") -> DataFrame:
    """Add slice (bigint) and on_boundary to every report, anchored at t0.

    Null times get null in both.  ``bounds="open"`` keeps rows off the
    boundaries; ``"left_closed"`` keeps every timed row; ``"all"`` filters
    nothing.
    """
    width = seconds * 1_000_000
    t0 = first_timestamp(pos).select(F.unix_micros("t0")).scalar()
    d = F.unix_micros("timestamp") - t0
    out = pos.withColumn("_d", d).withColumn("slice", F.floor(F.col("_d") / width).cast("bigint")) \
             .withColumn("on_boundary", F.col("_d") % width == 0).drop("_d")
    if bounds == "open":
        out = out.where(~F.col("on_boundary"))
    elif bounds == "left_closed":
        out = out.where(F.col("slice").isNotNull())
    return out


def slice_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice number and boundary flag of every stored report."""
    return time_slices(positions(spark, data_dir), bounds="all").select("position_id", "slice", "on_boundary")


def reports_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct flights in each non-empty slice under open bounds."""
    pos = positions(spark, data_dir)
    t0 = first_timestamp(pos).select(F.unix_micros("t0")).scalar()
    sliced = time_slices(pos, bounds="open")
    return (sliced.groupBy("slice")
            .agg(F.count(F.lit(1)).alias("reports"), distinct_tags("tag").alias("flights"))
            .select("slice", F.timestamp_micros(t0 + F.col("slice") * SLICE_MICROS).alias("slice_start"),
                    "reports", "flights"))


def history_to_messages(spark: SparkSession, data_dir: str, bounds: str = "open", target: str | None = None,
                        broker: Broker | None = None) -> DataFrame:
    """Send stored history as topic messages in one-minute slices, time-ordered.

    One JSON value per report off the slice boundaries, ordered by slice,
    timestamp and position_id.  See ``send_messages`` for where they go.
    """
    sliced = time_slices(positions(spark, data_dir), bounds=bounds)
    messages = sliced.select("slice", "position_id", "timestamp", encode_report().alias("value"))
    return send_messages(messages, ["slice", "timestamp", "position_id"], target, broker).select("slice", "position_id", "value")


def range_to_messages(spark: SparkSession, data_dir: str, start: str = "2026-05-05 00:00:00",
                      end: str = "2026-05-05 06:00:00", target: str | None = None,
                      broker: Broker | None = None) -> DataFrame:
    """Send the reports strictly between start and end (UTC) as messages, ordered by time."""
    pos = positions(spark, data_dir)
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    picked = pos.where((F.col("timestamp") > lo) & (F.col("timestamp") < hi))
    messages = picked.select("position_id", "timestamp", encode_report().alias("value"))
    return send_messages(messages, ["timestamp", "position_id"], target, broker).select("position_id", "value")


@dataclass(frozen=True)
class Broker:
    """A topic to send to: the connector's name and options, and how many partitions the topic has.

    Messages go out in ``steps`` time ranges, one after the other, so that no
    partition runs far ahead of the others.
    """

    options: dict[str, str]
    partitions: int = 8
    steps: int = 16
    fmt: str = "kafka"


def send_messages(messages: DataFrame, order: list[str], target: str | None = None, broker: Broker | None = None) -> DataFrame:
    """Send one null-key message per row of ``messages`` in the given order, and return what was sent.

    Messages land in the folder ``target`` (by default a new work folder), files
    and rows in order.  With a ``broker`` they also go to its topic.
    """
    keyed = messages.withColumn("key", F.lit(None).cast("binary"))
    sent = stored(keyed.orderBy(*order), target, "sent-messages").orderBy(*order)
    if broker is not None:
        publish(sent, order, broker)
    return sent


def publish(messages: DataFrame, order: list[str], broker: Broker) -> None:
    """Send stored messages to a broker by many tasks, in order within each topic partition.

    Each message gets a fixed partition, and one task sends all messages of a
    partition that fall into the present time range, sorted.  A retried task sends its
    range again, as any sender does that must not lose messages.
    """
    cuts = messages.agg(F.percentile_approx(F.unix_micros("timestamp"), [i / broker.steps for i in range(1, broker.steps)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    at = F.unix_micros("timestamp")
    placed = messages.withColumn("partition", F.pmod(F.xxhash64(*order), F.lit(broker.partitions)).cast("int"))
    for low, high in zip(edges, edges[1:]):
        step = placed if low is None else placed.where(at > low)
        step = step if high is None else step.where(at <= high)
        (step.repartition(broker.partitions, "partition").sortWithinPartitions("partition", *order)
         .select("partition", "key", F.col("value").cast("binary").alias("value"))
         .write.format(broker.fmt).options(**broker.options).mode("append").save())


def validate_history(spark: SparkSession, data_dir: str, valid_target: str | None = None,
                     quarantine_target: str | None = None, on_invalid: str = "quarantine") -> DataFrame:
    """Check the coordinates of every stored report: valid flag and the problem found.

    Usable reports are written to one table and the rest, with the problem, to a
    quarantine.  ``on_invalid="fail"`` stops with an error naming an invalid row.
    """
    pos = positions(spark, data_dir).withColumn("problem", coordinate_problem())
    if on_invalid == "fail":
        error = F.concat(F.lit("invalid report "), F.col("position_id"), F.lit(": "), F.col("problem"))
        pos = pos.withColumn("problem", F.when(F.col("problem").isNotNull(), F.raise_error(error).cast("string")))
    verdict = lambda rows: rows.select("position_id", F.col("problem").isNull().alias("valid"), "problem")
    usable = stored(pos.where(F.col("problem").isNull()).drop("problem"), valid_target, "valid-history")
    rest = stored(pos.where(F.col("problem").isNotNull()), quarantine_target, "history-quarantine")
    return verdict(usable.withColumn("problem", F.lit(None).cast("string"))).unionByName(verdict(rest))


CONTENT = ["tag", "to", "from", "timestamp", "lat", "lon", "alt"]


def dedup_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the history with one row per distinct report content, that of the smallest position_id.

    Null equals null and NaN equals NaN in the grouping.  The grouping is a
    hash aggregate with map-side combine, so a group of many copies is
    reduced before it is shuffled.
    """
    pos = positions(spark, data_dir)
    return stored(pos.groupBy(*CONTENT).agg(F.min("position_id").alias("position_id")).select("position_id", *CONTENT),
                  target, "distinct-history")


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports stored more than once: first id, number of copies, tag and time."""
    pos = positions(spark, data_dir)
    return (pos.groupBy(*CONTENT)
            .agg(F.min("position_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("first_id", "copies", "tag", "timestamp"))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and rule breaks for every stored column."""
    pos = positions(spark, data_dir)

    def text_bad(c):
        return (F.col(c) == "") | F.col(c).rlike(r"^\s|\s$")

    rules = {
        "position_id": ~F.col("position_id").rlike("^[0-9a-f]{24}$"),
        "tag": text_bad("tag"), "to": text_bad("to"), "from": text_bad("from"),
        "timestamp": F.col("timestamp") < F.lit("2000-01-01 00:00:00").cast("timestamp"),
        "lat": F.isnan("lat") | (F.abs("lat") > 90), "lon": F.isnan("lon") | (F.abs("lon") > 180),
        "alt": F.isnan("alt") | (F.col("alt") < 0),
    }
    aggs = []
    for c, bad in rules.items():
        aggs += [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"{c}__n"),
                 F.count_distinct(F.col(c)).cast("bigint").alias(f"{c}__d"),
                 F.sum(F.when(F.col(c).isNotNull() & bad, 1).otherwise(0)).cast("bigint").alias(f"{c}__i")]
    wide = pos.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__d`, `{c}__i`" for c in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (column, nulls, distinct_values, invalid)") \
        .select("column", F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                "distinct_values", F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"))


def tag_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call signs seen on two or more UTC days, with the routes they flew."""
    pos = positions(spark, data_dir).where(F.col("tag").isNotNull() & F.col("timestamp").isNotNull())
    pos = pos.withColumn("day", F.to_date("timestamp"))
    route = F.when(F.col("from").isNotNull() & F.col("to").isNotNull(), F.struct("from", "to"))
    return (pos.groupBy("tag")
            .agg(F.count_distinct("day").alias("days"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"), F.count_distinct(route).alias("routes"))
            .where(F.col("days") >= 2))


def export_history_by_day(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the history partitioned by UTC report date and return the written table.

    A rerun on the same target replaces the earlier output.  Days are gathered
    so that files stay few; Spark splits a busy day into several tasks and files.
    """
    target = target or new_work_dir(spark, "history-by-day")
    pos = positions(spark, data_dir).withColumn("report_date", F.to_date("timestamp"))
    pos.hint("rebalance", "report_date").write.mode("overwrite").partitionBy("report_date").parquet(target)
    return spark.read.parquet(target).select("position_id", "tag", "to", "from", "timestamp", "lat", "lon",
                                             "alt", "report_date")


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct flights per one-degree cell, for a traffic heat map."""
    pos = positions(spark, data_dir).where(valid_coordinates())
    cell_lat = F.least(F.floor("lat"), F.lit(89)).cast("int")
    cell_lon = F.least(F.floor("lon"), F.lit(179)).cast("int")
    return (pos.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("reports"), distinct_tags("tag").alias("flights")))


def positions_in_box(spark: SparkSession, data_dir: str, min_lat: float = -30.0, max_lat: float = 10.0,
                     min_lon: float = 170.0, max_lon: float = -170.0) -> DataFrame:
    """Valid reports inside a box; the box wraps across longitude 180 when min_lon > max_lon."""
    pos = positions(spark, data_dir)
    in_lat = (F.col("lat") >= min_lat) & (F.col("lat") <= max_lat)
    if min_lon <= max_lon:
        in_lon = (F.col("lon") >= min_lon) & (F.col("lon") <= max_lon)
    else:
        in_lon = (F.col("lon") >= min_lon) | (F.col("lon") <= max_lon)
    return pos.where(in_lat & in_lon & valid_coordinates())


def sampled_history(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible uniform sample: each report kept independently with ``fraction``.

    The decision is a hash of position_id and seed, so it does not depend on
    how the table is split into files or tasks.
    """
    pos = positions(spark, data_dir)
    u = F.abs(F.xxhash64(F.col("position_id"), F.lit(seed)) % (1 << 53)) / float(1 << 53)
    return pos.where(u < fraction)

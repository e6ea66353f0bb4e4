"""An archive of reports from several sources that can be merged again and again.

An archive is a folder of merges.  Each merge adds only what the archive didn't
have: new reports, and known ones that a source now has too.  It is partitioned
by UTC report day, so a merge reads just the days of its own reports.  Nothing is
ever rewritten, and merging the same reports twice adds no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions.geo import valid_coordinates
from skyledger.functions.wire import decode_reports, parse_time
from skyledger.plans.common import positions
from skyledger.plans.history import CONTENT
from skyledger.session import new_work_dir, numbered_folders
from skyledger.sources import read_messages

SOURCES = ["in_history", "in_topic"]
_SCHEMA = ("tag string, `to` string, `from` string, timestamp timestamp, lat double, lon double, alt double, "
           "in_history boolean, in_topic boolean")


def _landed(spark: SparkSession, archive: str) -> DataFrame:
    """All rows that merges have added so far, with their ``report_day``."""
    done = [f"{archive}/merge={n}" for n in numbered_folders(spark, archive, "merge", finished=True)]
    if not done:
        return spark.createDataFrame([], f"{_SCHEMA}, report_day date")
    rows = spark.read.schema(f"{_SCHEMA}, report_day date").option("basePath", archive).parquet(*done)
    return rows.select(*CONTENT, *SOURCES, "report_day")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """One row per distinct report, and which sources have it."""
    return _landed(spark, archive).groupBy(*CONTENT).agg(*(F.max(s).alias(s) for s in SOURCES))


def merge_reports(reports: DataFrame, source: str, archive: str) -> int:
    """Merge ``reports`` into ``archive`` as those of ``source``, and return the number of rows added.

    Reports are the same if all seven values are: null equals null and NaN
    equals NaN.  Known and new rows are grouped together, so copies are reduced
    before they are shuffled and no join has to compare nulls.
    """
    spark = reports.sparkSession
    new = reports.select(*CONTENT, *(F.lit(s == source).alias(s) for s in SOURCES), F.to_date("timestamp").alias("report_day"))
    known = _landed(spark, archive)
    if not known.isEmpty():
        days = new.select("report_day").distinct()  # as many as there are days
        known = known.join(F.broadcast(days.withColumnRenamed("report_day", "_day")), F.col("report_day").eqNullSafe(F.col("_day")), "left_semi")
    both = known.withColumn("_known", F.lit(True)).unionByName(new.withColumn("_known", F.lit(False)))
    held = F.coalesce(F.bool_or(F.when(F.col("_known"), F.col(source))), F.lit(False))
    added = (both.groupBy(*CONTENT, "report_day").agg(*(F.max(s).alias(s) for s in SOURCES), held.alias("_held"), F.bool_or(~F.col("_known")).alias("_new"))
             .where("_new AND NOT _held").drop("_held", "_new"))
    number = max(numbered_folders(spark, archive, "merge"), default=-1) + 1
    path = f"{archive}/merge={number}"
    added.hint("rebalance", "report_day").write.partitionBy("report_day").parquet(path)
    return spark.read.schema(_SCHEMA).parquet(path).count()


def merge_topic_into_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archive the live topic: stored history and valid topic reports merged, each report once.

    ``in_history`` and ``in_topic`` say which source had a report.  Run again on the
    same target with newer tables, it adds what is new.
    """
    target = target or new_work_dir(spark, "report-archive")
    history = positions(spark, data_dir)
    wire = decode_reports(read_messages(spark, data_dir)).where(valid_coordinates("Lat", "Lon"))
    topic = wire.withColumn("ts", parse_time(F.col("Timestamp"))).where("ts IS NOT NULL").select(
        F.col("Tag").alias("tag"), F.col("To").alias("to"), F.col("From").alias("from"), F.col("ts").alias("timestamp"),
        F.col("Lat").alias("lat"), F.col("Lon").alias("lon"), F.col("Alt").alias("alt"))
    merge_reports(history, "in_history", target)
    merge_reports(topic, "in_topic", target)
    return read_archive(spark, target)

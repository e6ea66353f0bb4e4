"""Live number of flights over each country right now.

Unlike a count of all flights ever seen, this one can fall: a flight counts in the
country of its latest report and leaves it when it moves on.  The state keeps that report for
each call sign.  A newer one in another country gives two changes, -1 and +1, and
the sink adds them to the totals of the batch before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.functions.geo import valid_coordinates
from skyledger.functions.wire import parse_time
from skyledger.operators.country import place_index, with_country
from skyledger.session import new_work_dir, share_package
from skyledger.streaming.jobs import LANDED, Topic
from skyledger.streaming.sinks import read_latest_batch

_AGE = ["ts_us", "partition", "offset"]  # a report is newer if these are greater, in this order
_REPORT = "tag string, ts_us long, partition int, offset long, country string"
_STATE = "ts_us long, partition int, offset long, country string"
_COUNTS = "country string, flights bigint"
_NO_CODE = "\0"  # stands for a missing country code, which is a country like any other


def latest_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The latest report per call sign of each portion, so that a call sign with many reports stays small."""
    for batch in batches:
        yield batch.sort_values(_AGE).drop_duplicates("tag", keep="last")


def country_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the latest report of one call sign changes; a late report changes nothing."""
    rows = pd.concat(list(batches)).sort_values(_AGE)
    newest = tuple(x.item() if hasattr(x, "item") else x for x in rows.iloc[-1][[*_AGE, "country"]])
    known = state.get if state.exists else None
    if known and tuple(known)[:3] >= newest[:3]:
        return
    state.update(newest)
    if known and known[3] == newest[3]:
        return
    left = [(known[3], -1)] if known else []
    yield pd.DataFrame([*left, (newest[3], 1)], columns=["country", "change"])


class _TotalsSink:
    """Add a batch's changes to the totals before it; every batch holds all countries with a flight.

    A retried batch starts from the same earlier totals, so it never counts twice.
    """

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def totals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The totals after a batch, a row per country, in one partition.

        They are summed in many tasks before one gets the rows: a task that sums
        several partitions keeps the memory of each until its end.
        """
        changes = batch.select(F.nullif("country", F.lit(_NO_CODE)).alias("country"), F.col("change").alias("flights"))
        before = read_latest_batch(batch.sparkSession, self.target, _COUNTS, before=batch_id)
        return before.unionByName(changes).groupBy("country").agg(F.sum("flights").alias("flights")).where("flights > 0").repartition(1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.totals(batch, batch_id).write.mode("overwrite").parquet(f"{self.target}/batch_id={batch_id}")


def stream_current_airspace(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                            target: str | None = None, topic: Topic = LANDED) -> DataFrame:
    """Number of flights over each country by their latest reports (country, flights).

    The latest report is the one with the greatest time, then partition, then
    offset, whatever the order of arrival.  A country that its last flight has left is gone.
    """
    share_package(spark)
    checkpoint = checkpoint or new_work_dir(spark, "airspace-ckpt")
    target = target or new_work_dir(spark, "airspace")
    reports = (topic.reports(spark, data_dir).where(valid_coordinates("Lat", "Lon"))
               .withColumn("ts_us", F.unix_micros(parse_time(F.col("Timestamp")))).where("ts_us IS NOT NULL"))
    located = with_country(reports, place_index(spark, data_dir), lat="Lat", lon="Lon", country="country").select(
        F.col("Tag").alias("tag"), "ts_us", "partition", "offset", F.coalesce("country", F.lit(_NO_CODE)).alias("country"))
    changes = (located.mapInPandas(latest_of_each, _REPORT).groupBy("tag")
               .applyInPandasWithState(country_changes, "country string, change long", _STATE, "update", GroupStateTimeout.NoTimeout))
    topic.run(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_TotalsSink(target)))
    return read_latest_batch(spark, target, _COUNTS)

"""The landed log of the keyed country-count sink, and the chart feed read from it.

The sink writes each micro-batch's changed running totals; the current value
of a key is its row in the highest batch.  Retried batches may be landed
twice with identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.operators.sequence import with_previous
from skyledger.plans.countries import history_country_counts
from skyledger.session import new_work_dir
from skyledger.sources import read_count_updates, read_country_names, read_places


def compact_counts(updates: DataFrame) -> DataFrame:
    """One current row per _id: the row of its highest batch_id."""
    return (updates.groupBy("_id")
            .agg(F.max_by(F.struct("Country", "Count"), "batch_id").alias("r"),
                 F.max("batch_id").alias("batch_id"))
            .select("_id", "r.Country", "r.Count", "batch_id"))


def current_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compact the count-sink log into a stored table with one current row per key.

    A rerun on the same target replaces the earlier rows.
    """
    target = target or new_work_dir(spark, "current-counts")
    compact_counts(read_count_updates(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed live counts beside a fresh recount of the stored history, per country; a side without it gives 0."""
    landed = compact_counts(read_count_updates(spark, data_dir)).select(
        F.col("_id").alias("country"), F.col("Count").alias("landed"), F.lit(0).alias("recounted"))
    recounted = history_country_counts(spark, data_dir).select("country", F.lit(0).alias("landed"), F.col("flights").alias("recounted"))
    return (landed.unionByName(recounted).groupBy("country")
            .agg(F.sum("landed").alias("landed"), F.sum("recounted").alias("recounted"))
            .withColumn("difference", F.col("landed") - F.col("recounted")))


def with_display_names(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Chart feed (id, datum): the country's display name, or the key itself when unnamed.

    The name table has one row per country code, a fixed dimension, so it is
    shipped to every task.
    """
    joined = counts.join(F.broadcast(names.select(F.col("country").alias("_c"), "name")),
                         F.col("Country") == F.col("_c"), "left")
    return joined.select(F.coalesce("name", "Country").alias("id"), F.col("Count").alias("datum"))


def chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current per-country counts with display names, ready for the bubble chart."""
    return with_display_names(compact_counts(read_count_updates(spark, data_dir)), read_country_names(spark, data_dir))


def count_log_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where a key's running count is lower than in its previous batch."""
    log = read_count_updates(spark, data_dir).select("_id", "batch_id", "Count").distinct()
    seq = with_previous(log, "_id", ["batch_id", "Count"], ["batch_id", "Count"])
    return (seq.where(F.col("prev_Count").isNotNull() & (F.col("Count") < F.col("prev_Count")))
            .select("_id", "batch_id", "Count", F.col("prev_batch_id"), F.col("prev_Count").alias("prev_count")))


def unnamed_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country keys used by the gazetteer or the count log that have no display name."""
    places = read_places(spark, data_dir).where(F.col("country_code").isNotNull())
    per_code = places.groupBy(F.col("country_code").alias("code")).agg(F.count(F.lit(1)).alias("places"))
    logged = read_count_updates(spark, data_dir).select(F.col("Country").alias("code")).distinct() \
        .withColumn("in_counts", F.lit(True))
    codes = per_code.join(logged, "code", "full")
    names = read_country_names(spark, data_dir).select(F.col("country").alias("code"))
    return (codes.join(F.broadcast(names), "code", "left_anti")
            .select("code", F.coalesce("places", F.lit(0)).cast("bigint").alias("places"),
                    F.coalesce("in_counts", F.lit(False)).alias("in_counts")))


def gazetteer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and populated places per country code, and whether the code has a name."""
    places = read_places(spark, data_dir)
    per = places.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum(F.when(F.col("feature_class") == "P", 1).otherwise(0)).cast("bigint").alias("populated"))
    names = read_country_names(spark, data_dir).select(F.col("country").alias("_c"), F.lit(True).alias("_n"))
    joined = per.join(F.broadcast(names), F.col("country_code") == F.col("_c"), "left")
    return joined.select("country_code", "places", "populated", F.coalesce("_n", F.lit(False)).alias("has_name"))


def gazetteer_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated places sharing exact coordinates, and the one the lookup picks."""
    pop = read_places(spark, data_dir).where(F.col("feature_class") == "P")
    return (pop.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("places"), F.min("geonameid").alias("winner"),
                 F.array_sort(F.transform(F.collect_set(F.struct("country_code")),
                                          lambda c: c["country_code"])).alias("countries"))
            .where(F.col("places") >= 2))


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The populated places that the country lookup searches."""
    from skyledger.sources import populated_places
    return populated_places(read_places(spark, data_dir))

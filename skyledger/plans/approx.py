"""Sketch-based answers: bounded-memory estimates that merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.plans.common import approx_distinct_tags, positions


def approx_top_tags(spark: SparkSession, data_dir: str, min_share: float = 0.01,
                    max_tracked: int = 20000) -> DataFrame:
    """Call signs with at least ``min_share`` of all stored reports, with estimated counts.

    A frequent-items sketch per task, merged into one small result; tags
    reported below three quarters of the share are left out, which keeps
    every heavy hitter and drops every tag well below it.
    """
    pos = positions(spark, data_dir)
    k = int(2 / min_share)
    stats = pos.agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(tag, {k}, {max_tracked})").alias("top"))
    items = stats.select("n", F.explode("top").alias("it"))
    return (items.where(F.col("it.item").isNotNull()
                        & (F.col("it.count") >= F.col("n") * (0.75 * min_share)))
            .select(F.col("it.item").alias("tag"), F.col("it.count").cast("bigint").alias("est_reports")))


def approx_daily_distinct_tags(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct call signs per UTC report day."""
    pos = positions(spark, data_dir).where(F.col("timestamp").isNotNull())
    return pos.groupBy(F.to_date("timestamp").alias("day")).agg(approx_distinct_tags("tag", rsd).alias("tags_est"))

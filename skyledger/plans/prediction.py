"""Destination prediction for reports that lack a destination.

The model is learned from reports that carry one: for a call sign flying
from an origin, the destination it most often reports; failing that, the
destination most often reported from the origin; failing that, the most
common destination overall.  Learning is a set of grouped counts and
arg-max aggregations, and prediction is a pair of equi-joins, so both scale
with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.plans.common import positions


def _known(col: str):
    return F.col(col).isNotNull() & (F.trim(F.col(col)) != "")


def fit_destinations(labeled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Most frequent destination per (tag, origin), per origin, and overall.

    Ties go to the smaller destination code.  Codes are compared upper-cased
    and trimmed, as airport codes are case-insensitive.
    """
    rows = labeled.select("tag", F.upper(F.trim("from")).alias("origin"), F.upper(F.trim("to")).alias("dest"))
    by_flight = (rows.where(F.col("tag").isNotNull() & _known("origin"))
                 .groupBy("tag", "origin", "dest").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("tag", "origin")
                 .agg(F.min_by("dest", F.struct(-F.col("n"), F.col("dest"))).alias("flight_dest")))
    by_origin = (rows.where(_known("origin")).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("origin").agg(F.min_by("dest", F.struct(-F.col("n"), F.col("dest"))).alias("origin_dest")))
    overall = (rows.groupBy("dest").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("dest").asc()).limit(1).select("dest"))
    return by_flight, by_origin, overall


def predict_destinations(targets: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Predicted destination and the basis used, for every target report."""
    by_flight, by_origin, overall = model
    t = targets.withColumn("origin_key", F.upper(F.trim("from")))
    joined = (t.join(by_flight, (t["tag"] == by_flight["tag"]) & (t["origin_key"] == by_flight["origin"]), "left")
              .drop(by_flight["tag"]).drop(by_flight["origin"]))
    joined = joined.join(by_origin, joined["origin_key"] == by_origin["origin"], "left").drop(by_origin["origin"])
    fallback = overall.select("dest").scalar()
    basis = (F.when(F.col("flight_dest").isNotNull(), F.lit("flight"))
             .when(F.col("origin_dest").isNotNull(), F.lit("origin")).otherwise(F.lit("overall")))
    return joined.select("position_id", "tag", F.col("from").alias("origin"),
                         F.coalesce("flight_dest", "origin_dest", fallback).alias("predicted_destination"),
                         basis.alias("basis"))


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination of every stored report that lacks one."""
    pos = positions(spark, data_dir)
    model = fit_destinations(pos.where(_known("to")))
    return predict_destinations(pos.where(~_known("to")), model)

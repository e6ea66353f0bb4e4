"""Origin and destination airports as stored with each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger.operators.graph import connected_components, pagerank
from skyledger.plans.common import distinct_tags, positions


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = positions(spark, data_dir)
    return pos.where(F.col("from").isNotNull() & (F.col("from") != "")
                     & F.col("to").isNotNull() & (F.col("to") != ""))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and reports for every (origin, destination) pair as stored, nulls included."""
    pos = positions(spark, data_dir)
    return (pos.groupBy(F.col("from").alias("origin"), F.col("to").alias("destination"))
            .agg(distinct_tags("tag").alias("flights"), F.count(F.lit(1)).alias("reports")))


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest routes by distinct flights, then reports, then codes."""
    per = (_routed(spark, data_dir)
           .groupBy(F.col("from").alias("origin"), F.col("to").alias("destination"))
           .agg(distinct_tags("tag").alias("flights"), F.count(F.lit(1)).alias("reports")))
    order = [F.col("flights").desc(), F.col("reports").desc(), F.col("origin").asc(), F.col("destination").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "origin", "destination", "flights", "reports")


def airport_route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into networks connected by flown routes."""
    routed = _routed(spark, data_dir)
    edges = routed.select(F.col("from").alias("src"), F.col("to").alias("dst")).distinct()
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    cc = connected_components(nodes, edges)
    return cc.select(F.col("id").alias("airport"), "component")


def airport_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Random-walk importance of each airport in the directed, flight-weighted route network."""
    routed = _routed(spark, data_dir)
    edges = (routed.groupBy(F.col("from").alias("src"), F.col("to").alias("dst"))
             .agg(distinct_tags("tag").cast("double").alias("weight")))
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return pagerank(nodes, edges, damping=damping).select(F.col("id").alias("airport"), "rank")

"""Inputs shared by the query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.functions.geo import valid_coordinates
from skyledger.operators.country import place_index, with_country
from skyledger.session import ensure_utc, new_work_dir
from skyledger.sources import read_positions


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_positions(spark, data_dir)


def stored(table: DataFrame, target: str | None, purpose: str) -> DataFrame:
    """Write a table to ``target``, by default a new work folder, and return what was written.

    A target that exists already is left as it is and raises an error.
    """
    target = target or new_work_dir(table.sparkSession, purpose)
    table.write.parquet(target)
    return table.sparkSession.read.schema(table.schema).parquet(target)


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reports with usable coordinates."""
    return positions(spark, data_dir).where(valid_coordinates("lat", "lon"))


def located_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored reports with country, nearest place_id and distance_km.

    Nothing is stored: each query reads just the columns that it needs.
    """
    return with_country(valid_positions(spark, data_dir), place_index(spark, data_dir),
                        keep_place=True, distance_km="distance_km")


def located_positions(spark: SparkSession, data_dir: str, timed: bool = False) -> DataFrame:
    """Valid stored reports, each with the country of its nearest populated place.

    With ``timed`` only reports with a timestamp are kept.
    """
    df = located_history(spark, data_dir)
    if timed:
        df = df.where(F.col("timestamp").isNotNull())
    return df


def distinct_tags(tag: str | Column = "tag") -> Column:
    """Exact number of distinct tags in a group, a null tag counting as one."""
    c = F.col(tag) if isinstance(tag, str) else tag
    return (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint")


def approx_distinct_tags(tag: str | Column = "tag", rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct tags, a null tag counting as one."""
    c = F.col(tag) if isinstance(tag, str) else tag
    return (F.approx_count_distinct(c, rsd) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("double")

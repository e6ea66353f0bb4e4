"""Country of a report: the country code of its nearest populated place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.operators.nearest import PlaceIndex, attach_nearest_place, build_place_index
from skyledger.sources.gazetteer import populated_places, read_places

_INDEXES: dict[tuple, PlaceIndex] = {}


def place_index(spark: SparkSession, data_dir: str, level: int | None = None, min_population: int | None = None) -> PlaceIndex:
    """The nearest-place index of the gazetteer in ``data_dir``, or of its places with at least ``min_population``.

    Built once per session and state of the gazetteer's files, then reused by
    every job in the session.
    """
    places = read_places(spark, data_dir)
    files = places.select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()
    key = (spark.sparkContext.applicationId, frozenset(map(tuple, files)), level, min_population)
    idx = _INDEXES.get(key)
    if idx is None:
        if min_population is not None:
            places = places.where(F.col("population") >= min_population)
        idx = build_place_index(spark, populated_places(places), level=level)
        _INDEXES[key] = idx
    return idx


def index_from_places(spark: SparkSession, places: DataFrame, level: int | None = None) -> PlaceIndex:
    """Index of an arbitrary gazetteer DataFrame (19-column layout)."""
    return build_place_index(spark, populated_places(places), level=level)


def with_country(reports: DataFrame, index: PlaceIndex, lat: str = "lat", lon: str = "lon",
                 country: str = "country", keep_place: bool = False,
                 distance_km: str | None = None) -> DataFrame:
    """Add the country of every row; one output row per input row.

    Invalid coordinates give a null country; a valid report with no
    populated place at all gives ``International Water``; an empty country
    code stays empty.
    """
    pid = "place_id" if keep_place else "_nn_place"
    out = attach_nearest_place(reports, index, lat=lat, lon=lon, place_id=pid,
                               country=country, distance_km=distance_km)
    return out if keep_place else out.drop(pid)


def valid_with_country(reports: DataFrame, index: PlaceIndex, lat: str = "lat", lon: str = "lon",
                       country: str = "country") -> DataFrame:
    """Only reports with usable coordinates, each with its country."""
    from skyledger.functions.geo import valid_coordinates
    return with_country(reports.where(valid_coordinates(lat, lon)), index, lat, lon, country)


__all__ = ["place_index", "index_from_places", "with_country", "valid_with_country", "F"]

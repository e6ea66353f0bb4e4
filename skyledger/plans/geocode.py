"""Reverse geocoding of stored reports, as a join and as a SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import WATER_LABEL
from skyledger.functions.geo import unit_vector, valid_coordinates
from skyledger.operators.country import place_index, with_country
from skyledger.operators.nearest import PlaceIndex, broadcast_limit, cell_key_sql
from skyledger.plans.common import positions, valid_positions
from skyledger.sources.gazetteer import populated_places, read_places


def geocode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest populated place, its country and the distance to it, for every report."""
    pos = positions(spark, data_dir).select("position_id", "lat", "lon")
    out = with_country(pos, place_index(spark, data_dir), keep_place=True, distance_km="distance_km")
    return out.select("position_id", "place_id", "country", "distance_km")


def gazetteer_cutoff_effect(spark: SparkSession, data_dir: str, min_population: int = 1000) -> DataFrame:
    """Reports per pair of countries: by all places, and by those with at least ``min_population`` people.

    Pairs of different countries show what a smaller gazetteer would cost.
    """
    points = valid_positions(spark, data_dir).select("lat", "lon")
    both = with_country(with_country(points, place_index(spark, data_dir), country="country_all"),
                        place_index(spark, data_dir, min_population=min_population), country="country_cut")
    return both.groupBy("country_all", "country_cut").agg(F.count("*").alias("reports"))


def register_country_function(spark: SparkSession, index: PlaceIndex, name: str = "get_country") -> None:
    """Register ``name(lat double, lon double) -> string`` for SQL users.

    It applies the same rules as ``with_country``.  The function looks up the
    cell of a point by a subquery, which Spark runs as a join with the cell
    table, so a gazetteer of any size will do and no Python is involved.
    """
    index.cells.createOrReplaceTempView(f"{name}_cells")
    x, y, z = "cos(radians(lat)) * cos(radians(lon))", "cos(radians(lat)) * sin(radians(lon))", "sin(radians(lat))"
    # Functions of arrays don't take subqueries, so a second function picks the nearest candidate.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_among(
            cands ARRAY<STRUCT<px DOUBLE, py DOUBLE, pz DOUBLE, place_id BIGINT, country STRING>>, lat DOUBLE, lon DOUBLE)
        RETURNS STRING
        RETURN IF(cands IS NULL, '{WATER_LABEL}', array_min(transform(cands, c -> struct(
            pow(c.px - {x}, 2) + pow(c.py - {y}, 2) + pow(c.pz - {z}, 2) AS d2, c.place_id, c.country))).country)""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat DOUBLE, lon DOUBLE) RETURNS STRING
        RETURN IF(abs(lat) <= 90 AND abs(lon) <= 180, {name}_among(
            (SELECT first(cands) FROM {name}_cells WHERE cell_key = {cell_key_sql(x, y, z, index.level)}), lat, lon), NULL)""")


def country_function_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``get_country(lat, lon)`` registered for SQL and applied to every stored report."""
    register_country_function(spark, place_index(spark, data_dir))
    positions(spark, data_dir).createOrReplaceTempView("stored_positions")
    return spark.sql("SELECT position_id, get_country(lat, lon) AS country FROM stored_positions")


def places_per_cell(places: DataFrame, max_level: int) -> DataFrame:
    """Populated places in each cube cell (level, cell_x, cell_y, cell_z, places) of every level up to ``max_level``.

    Level L cuts the cube around the earth into 2^L parts along each axis.  Cells are
    nested: places are counted once, at the finest level, and their numbers add up to
    those of the cells around them.
    """
    parts = 1 << max_level
    number = lambda v: F.least(F.floor((F.round(v, 12) + 1) / 2 * parts), F.lit(parts - 1)).cast("int")
    axes = ["cell_x", "cell_y", "cell_z"]
    finest = (places.where(valid_coordinates("lat", "lon")).select(*(number(v).alias(a) for v, a in zip(unit_vector("lat", "lon"), axes)))
              .groupBy(*axes).agg(F.count("*").alias("places")))
    levels = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
    outer = [F.expr(f"shiftright({a}, {max_level} - level)").alias(a) for a in axes]
    return levels.select("level", *outer, "places").groupBy("level", *axes).agg(F.sum("places").alias("places"))


def index_size_by_level(spark: SparkSession, n_places: int, max_level: int) -> list[tuple[int, int, bool]]:
    """For each level: rough bytes of a nearest-place index with cells of that size, and whether it can be broadcast.

    About 19 / h^2 cubes of edge h (the earth's radius is 1) meet the surface.  Each
    lists some four far candidates, and each place is listed by about twelve cells near it.
    """
    sizes = []
    for level in range(max_level + 1):
        cells = max(8, round(19 * 4.0 ** (level - 1)))
        sizes.append((level, size := cells * 24 + (4 * cells + 12 * n_places) * 56, size <= broadcast_limit(spark)))
    return sizes


def gazetteer_density_by_cell(spark: SparkSession, data_dir: str, max_level: int = 10) -> DataFrame:
    """Places per cube cell at every level, to choose the level of the nearest-place index.

    Prints for each level whether an index of that level stays under the broadcast limit.
    """
    cells = places_per_cell(populated_places(read_places(spark, data_dir)), max_level)
    total = cells.where("level = 0").agg(F.sum("places")).first()[0] or 0
    for level, size, fits in index_size_by_level(spark, total, max_level):
        print(f"level {level}: index of about {size / 1e6:.1f} MB, {'under' if fits else 'over'} the broadcast limit")
    return cells

"""The nearest-place join against brute force and hand-checked cases."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skyledger.operators.country import index_from_places, place_index, with_country
from skyledger.operators.nearest import build_place_index
from skyledger.plans.geocode import register_country_function
from skyledger.sources import read_positions


def _places(spark, rows):
    return spark.createDataFrame(
        [(pid, f"p{pid}", lat, lon, fc, cc) for pid, lat, lon, fc, cc in rows],
        "geonameid bigint, name string, latitude double, longitude double, feature_class string, "
        "country_code string")


# Hand-made gazetteer: Nordic capitals, two Pacific islands either side of
# longitude 180, an African place whose code is 'NA', and a minor place.
GOLDEN_PLACES = [
    (1, 59.33, 18.07, "P", "SE"), (2, 59.91, 10.75, "P", "NO"), (3, 55.68, 12.57, "P", "DK"),
    (4, -18.14, 178.44, "P", "FJ"), (5, -13.83, -171.76, "P", "WS"), (6, -22.56, 17.08, "P", "NA"),
    (7, 59.40, 17.90, "A", "XX"),
]
GOLDEN_REPORTS = [
    (1, "A", 59.40, 17.90, "SE"), (2, "A", 59.50, 16.50, "SE"), (3, "A", 59.90, 11.00, "NO"),
    (4, "B", 59.30, 18.00, "SE"), (5, "C", -17.00, -179.50, "FJ"), (6, "D", -25.00, 0.00, "NA"),
    (7, None, 55.70, 12.60, "DK"), (8, None, 55.60, 12.50, "DK"), (9, "E", None, 10.00, None),
    (10, "F", 91.0, 0.0, None), (11, "G", float("nan"), 1.0, None), (12, "H", 90.0, 180.0, "NO"),
]


def test_golden_cases(spark):
    idx = index_from_places(spark, _places(spark, GOLDEN_PLACES), level=4)
    reports = spark.createDataFrame([r[:4] for r in GOLDEN_REPORTS],
                                    "position_id int, tag string, lat double, lon double")
    got = {r["position_id"]: r["country"] for r in with_country(reports, idx).collect()}
    assert got == {r[0]: r[4] for r in GOLDEN_REPORTS}


def test_sql_function_follows_the_same_rules(spark):
    register_country_function(spark, index_from_places(spark, _places(spark, GOLDEN_PLACES), level=4), "country_at")
    spark.createDataFrame([r[:4] for r in GOLDEN_REPORTS], "position_id int, tag string, lat double, lon double") \
        .createOrReplaceTempView("golden_reports")
    got = spark.sql("SELECT position_id, country_at(lat, lon) FROM golden_reports").collect()
    assert dict(map(tuple, got)) == {r[0]: r[4] for r in GOLDEN_REPORTS}


def test_same_coordinates_lower_id_wins(spark):
    places = _places(spark, [(20, 10.0, 10.0, "P", "BB"), (10, 10.0, 10.0, "P", "AA"),
                             (30, -40.0, -40.0, "P", "CC")])
    idx = index_from_places(spark, places, level=3)
    reports = spark.createDataFrame([(1, 9.0, 9.0), (2, 10.0, 10.0)], "position_id int, lat double, lon double")
    got = {r["position_id"]: (r["place_id"], r["country"])
           for r in with_country(reports, idx, keep_place=True).collect()}
    assert got == {1: (10, "AA"), 2: (10, "AA")}


def test_empty_gazetteer_gives_water_label(spark):
    idx = index_from_places(spark, _places(spark, [(1, 0.0, 0.0, "A", "XX")]), level=3)
    reports = spark.createDataFrame([(1, 5.0, 5.0), (2, None, 5.0)], "position_id int, lat double, lon double")
    got = {r["position_id"]: r["country"] for r in with_country(reports, idx).collect()}
    assert got == {1: "International Water", 2: None}


def _brute_force(positions, places):
    pl = places[places.feature_class == "P"]
    la, lo = np.radians(pl.latitude.to_numpy()), np.radians(pl.longitude.to_numpy())
    P = np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], 1)
    ids = pl.geonameid.to_numpy()
    out = {}
    for pid, lat, lon in positions:
        a, b = np.radians(lat), np.radians(lon)
        q = np.array([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])
        d2 = ((P - q) ** 2).sum(1)
        out[pid] = int(ids[d2 == d2.min()].min())
    return out


def test_matches_brute_force_on_stored_reports(spark, small_dir):
    idx = place_index(spark, small_dir)
    pos = read_positions(spark, small_dir).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
        & (F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    got = {r["position_id"]: r["place_id"]
           for r in with_country(pos, idx, keep_place=True).select("position_id", "place_id").collect()}
    rows = [(r["position_id"], r["lat"], r["lon"]) for r in pos.select("position_id", "lat", "lon").collect()]
    want = _brute_force(rows, pq.read_table(f"{small_dir}/places.parquet").to_pandas())
    assert got == want


def test_every_level_gives_the_same_answer(spark, small_dir):
    from skyledger.sources import populated_places, read_places
    pop = populated_places(read_places(spark, small_dir))
    pos = read_positions(spark, small_dir).select("position_id", "lat", "lon")
    results = []
    for level in (3, 5):
        idx = build_place_index(spark, pop, level=level)
        results.append({r["position_id"]: r["place_id"]
                        for r in with_country(pos, idx, keep_place=True).collect()})
    assert results[0] == results[1]

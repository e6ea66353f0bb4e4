"""Flights over each country right now, with late, repeated and restarted input."""

import json
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from skyledger.plans.airspace import close_pairs
from skyledger.sources import read_messages
from skyledger.streaming import airspace
from skyledger.streaming.jobs import Topic

# Two countries, one of them without a code, and a far third; made up for the test.
PLACES = [(1, 10.0, 10.0, "AA"), (2, 10.0, 50.0, None), (3, -40.0, -100.0, "CC")]


@pytest.fixture()
def places_dir(spark, tmp_path):
    rows = spark.createDataFrame(PLACES, "geonameid long, latitude double, longitude double, country_code string")
    rows.selectExpr("geonameid", "'x' AS name", "'x' AS asciiname", "'' AS alternatenames", "latitude", "longitude", "'P' AS feature_class",
                    "'PPL' AS feature_code", "country_code", "'' AS cc2", "'' AS admin1_code", "'' AS admin2_code", "'' AS admin3_code",
                    "'' AS admin4_code", "0L AS population", "0 AS elevation", "0 AS dem", "'UTC' AS timezone",
                    "current_date() AS modification_date").write.parquet(f"{tmp_path}/places.parquet")
    return str(tmp_path)


def land(spark, folder, number, reports):
    """Write records (offset, tag, minute, longitude) to the topic folder; all made up."""
    rows = [(0, o, json.dumps({"Tag": t, "Timestamp": None if m is None else f"2026-05-04T10:{m:02}:00Z", "Lat": 10.0, "Lon": x})) for o, t, m, x in reports]
    (spark.createDataFrame(rows, "partition int, offset long, value string")
     .selectExpr("partition", "offset", "current_timestamp() AS timestamp", "0 AS timestampType", "'t' AS topic", "CAST(null AS BINARY) AS key",
                 "CAST(value AS BINARY) AS value").write.parquet(f"{folder}/topic/n{number}"))


def test_flights_leave_their_old_country(spark, places_dir):
    def now():
        found = airspace.stream_current_airspace(spark, places_dir, f"{places_dir}/ckpt", f"{places_dir}/out", Topic(path=f"{places_dir}/topic/*"))
        return {r["country"]: r["flights"] for r in found.collect()}

    land(spark, places_dir, 0, [(1, "A", 5, 11.0), (2, "B", 5, 12.0), (3, None, 5, 51.0), (4, "A", 6, 12.0), (5, "D", None, 12.0)])
    assert now() == {"AA": 2, None: 1}
    land(spark, places_dir, 1, [(6, "A", 7, 50.0), (7, "B", 4, 50.0), (8, None, 5, 51.0)])  # B's report is late, the null tag's a resend
    assert now() == {"AA": 1, None: 2}
    land(spark, places_dir, 2, [(9, "B", 5, 50.0)])  # the same time as before with a greater offset: newer
    assert now() == {None: 3}
    assert now() == {None: 3}  # a restart without new records


def test_a_retried_batch_counts_once(spark, tmp_path):
    sink = airspace._TotalsSink(str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, "country string, change long")
    sink(rows(("AA", 1), ("AA", 1), ("BB", 1)), 0)
    for _ in range(2):
        sink(rows(("AA", -1), ("BB", -1), ("CC", 1)), 1)
    assert {tuple(r) for r in airspace.read_latest_batch(spark, str(tmp_path), airspace._COUNTS).collect()} == {("AA", 1), ("CC", 1)}


def test_totals_are_summed_before_one_task_writes_them(spark, tmp_path):
    """Each sum of a partition keeps its memory until the task ends, so no task may have several."""
    changes = spark.createDataFrame([("AA", 2), ("BB", 1), ("AA", -1)], "country string, change long")
    totals = airspace._TotalsSink(str(tmp_path)).totals(changes, 0)
    assert sorted(map(tuple, totals.collect())) == [("AA", 1), ("BB", 1)]
    assert totals.rdd.getNumPartitions() == 1
    assert "Coalesce" not in totals._jdf.queryExecution().executedPlan().toString()


def test_current_airspace_of_the_landed_topic(spark, small_dir):
    from skyledger.functions.geo import valid_coordinates
    from skyledger.functions.wire import decode_reports, parse_time
    from skyledger.operators.country import place_index, with_country

    wire = decode_reports(read_messages(spark, small_dir), keep=["partition", "offset"]).where(valid_coordinates("Lat", "Lon"))
    located = with_country(wire.withColumn("ts", parse_time(F.col("Timestamp"))).where("ts IS NOT NULL"), place_index(spark, small_dir), lat="Lat", lon="Lon")
    reports = located.select("Tag", "ts", "partition", "offset", "country").toPandas()
    expected = duckdb.sql("""SELECT country, count(*) FROM (SELECT country, row_number() OVER (PARTITION BY Tag ORDER BY ts DESC, "partition" DESC,
                             "offset" DESC) AS n FROM reports) AS r WHERE n = 1 GROUP BY country""").fetchall()
    assert sorted(map(tuple, airspace.stream_current_airspace(spark, small_dir).collect()), key=str) == sorted(expected, key=str)


def test_close_pairs_equal_all_pairs(spark):
    """Dense made-up traffic around a pole, on longitude 180, on the equator and at one airport."""
    draw, rows = random.Random(5), []
    for lat, lon in ((89.99, 0.0), (10.0, 180.0), (0.0, 0.0), (51.5, -0.4)):
        for _ in range(150):
            x = lon + draw.uniform(-0.3, 0.3) * (400 if lat > 80 else 1)
            rows.append((f"F{draw.randint(0, 40)}", draw.randint(-60, 60) * 2.5, min(90.0, lat + draw.uniform(-0.2, 0.2)), (x + 180) % 360 - 180, float(draw.randint(0, 6) * 500)))

    def km(a, b):
        la, lb, d = math.radians(a[2]), math.radians(b[2]), math.radians(a[3] - b[3])
        return 2 * 6371 * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(d / 2) ** 2))

    expected = sorted((a[0], b[0], round(km(a, b), 6)) for a in rows for b in rows
                      if a[0] < b[0] and abs(a[1] - b[1]) <= 10 and abs(a[4] - b[4]) < 1000 and km(a, b) <= 9.26)
    reports = spark.createDataFrame(rows, "flight string, s double, lat double, lon double, alt double").selectExpr(
        "flight", "timestamp_micros(CAST(s * 1000000 AS BIGINT)) AS timestamp", "lat", "lon", "alt")
    found = close_pairs(reports, 9.26, 10.0, 1000.0).select("a.flight", "b.flight", "km").collect()
    assert len(expected) > 200 and sorted((a, b, round(d, 6)) for a, b, d in found) == expected

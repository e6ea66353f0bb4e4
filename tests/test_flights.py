"""Which reports form one flight, against a comparison of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from skyledger.operators.graph import chained_components
from skyledger.plans import flights


def km(a, b):
    la, lb, d = math.radians(a[3]), math.radians(b[3]), math.radians(a[4] - b[4])
    return 2 * 6371 * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(d / 2) ** 2))


def by_all_pairs(rows):
    """position_id -> flight for rows (position_id, call_sign, seconds, lat, lon)."""
    flight = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            gap = abs(a[2] - b[2])
            if a[1] == b[1] and gap <= 300 and km(a, b) <= 1 + 1500 * gap / 3600:
                x, y = sorted((flight[a[0]], flight[b[0]]))
                flight = {k: x if v == y else v for k, v in flight.items()} if x != y else flight
    return flight


def test_flights_equal_all_pairs(spark):
    """Made-up traffic: a call sign shared by crossing aircraft, one used again later, one without a name, and stray reports."""
    draw, rows = random.Random(3), []

    def fly(sign, start, lat, lon, north, east, reports):
        t = start
        for _ in range(reports):
            rows.append((f"{draw.getrandbits(64):016x}", sign, t, lat + north * (t - start) / 3600, (lon + east * (t - start) / 3600 + 180) % 360 - 180))
            t += draw.choice([5.0, 20.0, 60.0, 240.0])

    for k in range(12):
        fly("SHARED", 600.0 * (k % 5), 10.0 + k % 4, 179.0 + k % 3, draw.uniform(-7, 7), draw.uniform(-7, 7), 35)
    for start in (0.0, 9000.0, 90000.0):
        fly("AGAIN1", start, 50.0, 8.0, 4.0, 5.0, 20)
        fly(None, start + 7, -30.0, 20.0, 4.0, 5.0, 20)
    for i in range(0, len(rows), 40):  # strays far from the rest, and a report at the same time and place
        rows += [(f"f{i:015x}", rows[i][1], rows[i][2] + 1, -80.0, 0.0), (f"e{i:015x}", *rows[i][1:])]
    expected = by_all_pairs(rows)
    reports = spark.createDataFrame(rows, "position_id string, call_sign string, s double, lat double, lon double").withColumn(
        "timestamp", F.timestamp_micros((F.col("s") * 1_000_000).cast("bigint")))
    found = flights.with_flight(reports)
    assert found.columns == [*reports.columns, "flight"]
    assert sorted((r["position_id"], r["flight"]) for r in found.collect()) == sorted(expected.items())
    assert len({f for p, f in expected.items()}) > 15
    assert flights.with_flight(reports.limit(0)).count() == 0


def test_dense_traffic_needs_few_comparisons(monkeypatch):
    """Made-up reports of many aircraft under one call sign: ten times as many in the same time need about ten times the comparisons."""
    def compared(n):
        draw, seen = np.random.default_rng(5), []
        at = np.column_stack((np.ones(n), draw.uniform(0, 0.02, (n, 2))))
        at /= np.linalg.norm(at, axis=1, keepdims=True)
        us = draw.integers(0, 1_200_000_000, n)
        monkeypatch.setattr(flights.np, "arcsin", lambda x, f=np.arcsin: seen.append(len(x)) or f(x))
        found = flights.first_linked(us, at, 300_000_000, 1.0, 1500.0)
        monkeypatch.undo()
        assert found[0] == 0 and (found <= np.arange(n)).all() and (found[found] == found).all()
        return sum(seen)

    assert compared(5000) < 20 * compared(500)


def test_flights_per_country(spark, small_dir):
    from skyledger.plans.airspace import call_sign
    from skyledger.plans.common import located_positions

    rows = [tuple(r) for r in located_positions(spark, small_dir, timed=True).select(
        "position_id", call_sign(), F.unix_micros("timestamp") / 1e6, "lat", "lon", "country").collect()]
    flight, times, over = by_all_pairs(rows), {}, {}
    for r in rows:
        times.setdefault(flight[r[0]], set()).add(r[2])
        over.setdefault(r[5], set()).add((flight[r[0]], r[1]))
    real = {c: {(f, s) for f, s in seen if len(times[f]) > 1} for c, seen in over.items()}
    expected = {(c, len(seen), len({s for _, s in seen})) for c, seen in real.items() if seen}
    assert {tuple(r) for r in flights.individual_flights_per_country(spark, small_dir).collect()} == expected


def test_long_chains(spark):
    draw = random.Random(1)
    names = draw.sample(range(10_000), 400)
    edges = [*zip(names[:299], names[1:300]), *zip(names[300:399], names[301:]), (names[5], names[5])]
    draw.shuffle(edges)
    nodes = spark.createDataFrame([(n,) for n in [*names, -1]], "id long")
    found = dict(map(tuple, chained_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert found == {n: min(names[:300]) for n in names[:300]} | {n: min(names[300:]) for n in names[300:]} | {-1: -1}

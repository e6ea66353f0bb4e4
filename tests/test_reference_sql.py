"""Queries against their plain SQL statements, run by DuckDB on the smallest tables."""

import math

import duckdb
import pytest

from skyledger.plans import airspace, countries, counts_log, geocode, history, reference_sql, routes, tracks

CASES = [
    (countries.history_country_counts, reference_sql.HISTORY_COUNTRY_COUNTS_SQL),
    (countries.daily_flights_per_country, reference_sql.DAILY_FLIGHTS_PER_COUNTRY_SQL),
    (countries.first_entry_per_country, reference_sql.FIRST_ENTRY_PER_COUNTRY_SQL),
    (geocode.geocode_history, reference_sql.GEOCODE_HISTORY_SQL),
    (countries.restated_daily_counts, reference_sql.RESTATED_DAILY_COUNTS_SQL),
    (geocode.gazetteer_cutoff_effect, reference_sql.GAZETTEER_CUTOFF_EFFECT_SQL),
    (geocode.country_function_sql, reference_sql.COUNTRY_FUNCTION_SQL),
    (tracks.border_crossings, reference_sql.BORDER_CROSSINGS_SQL),
    (airspace.close_encounters, reference_sql.CLOSE_ENCOUNTERS_SQL),
    (airspace.peak_airspace_load, reference_sql.PEAK_AIRSPACE_LOAD_SQL),
    (tracks.country_dwell_time, reference_sql.COUNTRY_DWELL_TIME_SQL),
    (tracks.speed_outliers, reference_sql.SPEED_OUTLIERS_SQL),
    (tracks.altitude_anomalies, reference_sql.ALTITUDE_ANOMALIES_SQL),
    (tracks.flight_sessions, reference_sql.FLIGHT_SESSIONS_SQL),
    (tracks.flight_track_stats, reference_sql.FLIGHT_TRACK_STATS_SQL),
    (history.reports_per_slice, reference_sql.REPORTS_PER_SLICE_SQL),
    (history.dedup_history, reference_sql.DEDUP_HISTORY_SQL),
    (routes.top_routes, reference_sql.TOP_ROUTES_SQL),
    (counts_log.chart_feed, reference_sql.CHART_FEED_SQL),
    (counts_log.unnamed_country_codes, reference_sql.UNNAMED_COUNTRY_CODES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["positions", "places", "country_names", "count_updates", "messages"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, small_dir, duck, query, sql):
    assert _rows(query(spark, small_dir).collect()) == _rows(duck.execute(sql).fetchall())

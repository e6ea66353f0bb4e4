"""Brute-force SQL statements of what the queries return, for testing.

Each constant is DuckDB SQL over the stored tables registered as views
under their own names (positions, places, country_names, count_updates,
messages).  They state results plainly -- the country lookup here compares
every report with every populated place -- so they only suit small test
tables; the library computes the same answers with scalable Spark plans.
"""

# Valid reports, each with the country of its nearest populated place by
# great-circle (haversine) distance, ties to the lower geonameid.
LOCATED_POSITIONS_CTE = """
WITH pop AS (
  SELECT geonameid AS place_id, latitude AS plat, longitude AS plon, country_code AS pcountry
  FROM places WHERE feature_class = 'P'
), vpos AS (
  SELECT * FROM positions
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND abs(lat) <= 90 AND abs(lon) <= 180
), scored AS (
  SELECT v.position_id, g.place_id, g.pcountry,
         pow(sin(radians(g.plat - v.lat) / 2), 2)
         + cos(radians(v.lat)) * cos(radians(g.plat)) * pow(sin(radians(g.plon - v.lon) / 2), 2) AS h
  FROM vpos v CROSS JOIN pop g
), nearest AS (
  SELECT position_id, place_id, pcountry, h FROM (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY h, place_id) AS rn FROM scored
  ) WHERE rn = 1
), located AS (
  SELECT v.*, n.place_id,
         CASE WHEN n.place_id IS NULL THEN 'International Water' ELSE n.pcountry END AS country,
         2 * 6371.0 * asin(sqrt(n.h)) AS distance_km
  FROM vpos v LEFT JOIN nearest n USING (position_id)
)
"""

HISTORY_COUNTRY_COUNTS_SQL = LOCATED_POSITIONS_CTE + """
SELECT country, count(*) AS flights
FROM (SELECT DISTINCT tag, country FROM located) v GROUP BY country
"""

HISTORY_COUNTS_AS_DOCUMENTS_SQL = LOCATED_POSITIONS_CTE + """
SELECT country AS _id, country AS "Country", count(*) AS "Count"
FROM (SELECT DISTINCT tag, country FROM located) v GROUP BY country
"""

TOP_COUNTRIES_SQL = LOCATED_POSITIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, country) AS INTEGER) AS rank, country, flights
FROM (SELECT country, count(*) AS flights FROM (SELECT DISTINCT tag, country FROM located) v GROUP BY country)
ORDER BY flights DESC, country LIMIT 10
"""

ALTITUDE_BAND_FLIGHTS_SQL = LOCATED_POSITIONS_CTE + """
SELECT country, CAST(floor(alt / 10000) * 10000 AS BIGINT) AS band,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights, count(*) AS reports
FROM located WHERE alt IS NOT NULL AND NOT isnan(alt) GROUP BY 1, 2
"""

DAILY_FLIGHTS_PER_COUNTRY_SQL = LOCATED_POSITIONS_CTE + """
SELECT CAST("timestamp" AS DATE) AS day, country,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights, count(*) AS reports
FROM located WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

HOURLY_FLIGHTS_PER_COUNTRY_SQL = LOCATED_POSITIONS_CTE + """
SELECT date_trunc('hour', "timestamp") AS window_start, country,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights, count(*) AS reports
FROM located WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

VISIT_SPANS_SQL = LOCATED_POSITIONS_CTE + """
SELECT tag, country, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS reports
FROM located WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_DISTANCE_STATS_SQL = LOCATED_POSITIONS_CTE + """
SELECT country, count(*) AS reports, avg(distance_km) AS mean_km, max(distance_km) AS max_km
FROM located GROUP BY country
"""

FIRST_ENTRY_PER_COUNTRY_SQL = LOCATED_POSITIONS_CTE + """
SELECT country, tag, position_id, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY "timestamp", position_id) AS rn
  FROM located WHERE "timestamp" IS NOT NULL
) WHERE rn = 1
"""

ROUTE_COUNTRIES_SQL = LOCATED_POSITIONS_CTE + """
SELECT origin, destination, list_sort(list(country), 'ASC', 'NULLS LAST') AS countries, count(*) AS country_count
FROM (SELECT DISTINCT "from" AS origin, "to" AS destination, country FROM located
      WHERE "from" IS NOT NULL AND "from" <> '' AND "to" IS NOT NULL AND "to" <> '')
GROUP BY 1, 2
"""

COUNTRY_COOCCURRENCE_SQL = LOCATED_POSITIONS_CTE + """
, visits AS (SELECT DISTINCT tag, country FROM located)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS flights
FROM visits a JOIN visits b ON a.tag IS NOT DISTINCT FROM b.tag AND a.country < b.country
GROUP BY 1, 2
"""

GEOCODE_HISTORY_SQL = LOCATED_POSITIONS_CTE + """
SELECT p.position_id, l.place_id, l.country, l.distance_km
FROM positions p LEFT JOIN located l USING (position_id)
"""

COUNTRY_FUNCTION_SQL = LOCATED_POSITIONS_CTE + """
SELECT p.position_id, l.country FROM positions p LEFT JOIN located l USING (position_id)
"""

LATEST_POSITION_PER_FLIGHT_SQL = LOCATED_POSITIONS_CTE + """
SELECT t.tag, t.position_id, t."timestamp", t.lat, t.lon, t.alt, l.country FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY "timestamp" DESC, position_id DESC) AS rn
  FROM positions WHERE "timestamp" IS NOT NULL
) t LEFT JOIN located l USING (position_id) WHERE t.rn = 1
"""

# Consecutive valid, timed reports of each flight (by timestamp, position_id),
# each with its predecessor's country and time.
_SEQUENCE = """
, seq AS (
  SELECT *, lag(country) OVER w AS prev_country, lag("timestamp") OVER w AS prev_ts
  FROM located WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY tag ORDER BY "timestamp", position_id)
)
"""

BORDER_CROSSINGS_SQL = LOCATED_POSITIONS_CTE + _SEQUENCE + """
SELECT prev_country AS from_country, country AS to_country, count(*) AS crossings,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights
FROM seq WHERE prev_country IS NOT NULL AND prev_country <> country GROUP BY 1, 2
"""

COUNTRY_DWELL_TIME_SQL = LOCATED_POSITIONS_CTE + _SEQUENCE + """
SELECT tag, country,
       CAST(sum(CASE WHEN prev_country = country AND epoch_us("timestamp") - epoch_us(prev_ts) <= 900000000
                     THEN (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 ELSE 0 END) AS DOUBLE) AS dwell_seconds
FROM seq GROUP BY 1, 2
"""

SLICE_ASSIGNMENT_SQL = """
WITH t AS (SELECT epoch_us(min("timestamp")) AS t0 FROM positions)
SELECT position_id, CAST(floor((epoch_us("timestamp") - t0) / 60000000) AS BIGINT) AS slice,
       (epoch_us("timestamp") - t0) % 60000000 = 0 AS on_boundary
FROM positions, t
"""

REPORTS_PER_SLICE_SQL = """
WITH t AS (SELECT epoch_us(min("timestamp")) AS t0 FROM positions),
s AS (
  SELECT tag, CAST(floor((epoch_us("timestamp") - t0) / 60000000) AS BIGINT) AS slice, t0
  FROM positions, t
  WHERE "timestamp" IS NOT NULL AND (epoch_us("timestamp") - t0) % 60000000 <> 0
)
SELECT slice, make_timestamp(any_value(t0) + slice * 60000000) AS slice_start, count(*) AS reports,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights
FROM s GROUP BY slice
"""

VALIDATE_HISTORY_SQL = """
SELECT position_id, problem IS NULL AS valid, problem FROM (
  SELECT position_id,
         CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinate'
              WHEN isnan(lat) OR isnan(lon) THEN 'nan_coordinate'
              WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' END AS problem
  FROM positions)
"""

DEDUP_HISTORY_SQL = """
SELECT min(position_id) AS position_id, tag, "to", "from", "timestamp", lat, lon, alt
FROM positions GROUP BY tag, "to", "from", "timestamp", lat, lon, alt
"""

DUPLICATE_REPORTS_SQL = """
SELECT min(position_id) AS first_id, count(*) AS copies, tag, "timestamp"
FROM positions GROUP BY tag, "to", "from", "timestamp", lat, lon, alt HAVING count(*) >= 2
"""

TAG_REUSE_SQL = """
SELECT tag, count(DISTINCT CAST("timestamp" AS DATE)) AS days, min(CAST("timestamp" AS DATE)) AS first_day,
       max(CAST("timestamp" AS DATE)) AS last_day,
       count(DISTINCT CASE WHEN "from" IS NOT NULL AND "to" IS NOT NULL THEN ("from", "to") END) AS routes
FROM positions WHERE tag IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY tag HAVING count(DISTINCT CAST("timestamp" AS DATE)) >= 2
"""

GRID_DENSITY_SQL = """
SELECT CAST(least(floor(lat), 89) AS INTEGER) AS cell_lat, CAST(least(floor(lon), 179) AS INTEGER) AS cell_lon,
       count(*) AS reports, count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights
FROM positions
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY 1, 2
"""

POSITIONS_IN_BOX_SQL = """
SELECT * FROM positions
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND abs(lat) <= 90 AND abs(lon) <= 180
  AND lat BETWEEN -30 AND 10 AND (lon >= 170 OR lon <= -170)
"""

ROUTE_MATRIX_SQL = """
SELECT "from" AS origin, "to" AS destination,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights, count(*) AS reports
FROM positions GROUP BY 1, 2
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, reports DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, flights, reports
FROM (
  SELECT "from" AS origin, "to" AS destination,
         count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights, count(*) AS reports
  FROM positions WHERE "from" IS NOT NULL AND "from" <> '' AND "to" IS NOT NULL AND "to" <> ''
  GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

CURRENT_COUNTS_SQL = """
SELECT _id, arg_max("Country", batch_id) AS "Country", arg_max("Count", batch_id) AS "Count",
       max(batch_id) AS batch_id
FROM count_updates GROUP BY _id
"""

CHART_FEED_SQL = """
WITH cur AS (SELECT _id, arg_max("Country", batch_id) AS c, arg_max("Count", batch_id) AS n
             FROM count_updates GROUP BY _id)
SELECT coalesce(cn.name, cur.c) AS id, cur.n AS datum FROM cur LEFT JOIN country_names cn ON cn.country = cur.c
"""

UNNAMED_COUNTRY_CODES_SQL = """
WITH codes AS (
  SELECT country_code AS code FROM places WHERE country_code IS NOT NULL
  UNION SELECT "Country" FROM count_updates
)
SELECT code, (SELECT count(*) FROM places p WHERE p.country_code = codes.code) AS places,
       EXISTS (SELECT 1 FROM count_updates u WHERE u."Country" = codes.code) AS in_counts
FROM codes WHERE code NOT IN (SELECT country FROM country_names)
"""

GAZETTEER_COVERAGE_SQL = """
SELECT country_code, count(*) AS places, sum(CASE WHEN feature_class = 'P' THEN 1 ELSE 0 END) AS populated,
       coalesce(country_code IN (SELECT country FROM country_names), false) AS has_name
FROM places GROUP BY country_code
"""

GAZETTEER_TIES_SQL = """
SELECT latitude, longitude, count(*) AS places, min(geonameid) AS winner,
       list_sort(list(DISTINCT country_code), 'ASC', 'NULLS LAST') AS countries
FROM places WHERE feature_class = 'P' GROUP BY latitude, longitude HAVING count(*) >= 2
"""

LOAD_GAZETTEER_SQL = """
SELECT geonameid AS place_id, latitude AS lat, longitude AS lon, country_code AS country
FROM places WHERE feature_class = 'P'
"""

COUNT_LOG_MONOTONICITY_SQL = """
SELECT _id, batch_id, "Count", prev_batch_id, prev_count FROM (
  SELECT *, lag(batch_id) OVER w AS prev_batch_id, lag("Count") OVER w AS prev_count
  FROM (SELECT DISTINCT _id, batch_id, "Count" FROM count_updates)
  WINDOW w AS (PARTITION BY _id ORDER BY batch_id)
) WHERE "Count" < prev_count
"""

FLIGHT_SESSIONS_SQL = """
WITH s AS (
  SELECT tag, position_id, "timestamp",
         CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000
              THEN 1 ELSE 0 END AS start
  FROM positions WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY tag ORDER BY "timestamp", position_id)
), n AS (
  SELECT tag, "timestamp", sum(start) OVER (PARTITION BY tag ORDER BY "timestamp", position_id
                                             ROWS UNBOUNDED PRECEDING) AS session FROM s
)
SELECT tag, CAST(session AS INTEGER) AS session, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       count(*) AS reports
FROM n GROUP BY 1, 2
"""

SPEED_OUTLIERS_SQL = """
WITH v AS (
  SELECT position_id, tag, "timestamp", lat, lon,
         lag(position_id) OVER w AS prev_id, lag("timestamp") OVER w AS prev_ts,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM positions
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY tag ORDER BY "timestamp", position_id)
), g AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS gap_seconds,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))) AS km
  FROM v WHERE prev_ts IS NOT NULL
)
SELECT position_id, prev_id AS prev_position_id, tag, gap_seconds, km / (gap_seconds / 3600.0) AS speed_kmh
FROM g WHERE gap_seconds > 0 AND km / (gap_seconds / 3600.0) > 1500
"""

ALTITUDE_ANOMALIES_SQL = """
WITH v AS (
  SELECT position_id, tag, alt,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 6e7 AS gap_min,
         lag(alt) OVER w AS prev_alt
  FROM positions WHERE "timestamp" IS NOT NULL AND alt IS NOT NULL AND NOT isnan(alt)
  WINDOW w AS (PARTITION BY tag ORDER BY "timestamp", position_id)
), r AS (
  SELECT *, CASE WHEN gap_min > 0 THEN abs(alt - prev_alt) / gap_min END AS rate_ft_min FROM v
)
SELECT position_id, tag, alt,
       CASE WHEN alt < 0 OR alt > 60000 THEN 'out_of_range' ELSE 'rate' END AS reason, rate_ft_min
FROM r WHERE alt < 0 OR alt > 60000 OR rate_ft_min > 10000
"""

FLIGHT_TRACK_STATS_SQL = """
WITH legs AS (
  SELECT tag, 2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
             * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2))) AS km
  FROM positions
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND abs(lat) <= 90 AND abs(lon) <= 180 AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY tag ORDER BY "timestamp", position_id)
), path AS (SELECT tag, coalesce(sum(km), 0) AS path_km FROM legs GROUP BY tag)
SELECT p.tag, count(*) AS reports,
       sum(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
                 AND abs(lat) <= 90 AND abs(lon) <= 180 THEN 1 ELSE 0 END) AS valid_reports,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       min(CASE WHEN NOT isnan(alt) THEN alt END) AS min_alt, max(CASE WHEN NOT isnan(alt) THEN alt END) AS max_alt,
       coalesce(any_value(path.path_km), 0) AS path_km
FROM positions p LEFT JOIN path ON p.tag IS NOT DISTINCT FROM path.tag GROUP BY p.tag
"""

SLIDING_FLIGHTS_PER_COUNTRY_SQL = LOCATED_POSITIONS_CTE + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, country,
       count(DISTINCT tag) + max(CASE WHEN tag IS NULL THEN 1 ELSE 0 END) AS flights
FROM (
  SELECT tag, country, (epoch_us("timestamp") // 300000000) * 300000000 - k * 300000000 AS ws
  FROM located, (VALUES (0), (1)) v(k) WHERE "timestamp" IS NOT NULL
) GROUP BY ws, country
"""

CLOSE_ENCOUNTERS_SQL = """
WITH r AS (
  SELECT position_id, translate(trim(tag, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS flight,
         "timestamp" AS ts, radians(lat) AS la, radians(lon) AS lo, alt
  FROM positions
  WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND "timestamp" IS NOT NULL AND alt IS NOT NULL AND NOT isnan(alt)
), pairs AS (
  SELECT a.flight AS flight_a, b.flight AS flight_b, least(a.ts, b.ts) AS ts,
         2 * 6371.0 * asin(sqrt(pow(sin((a.la - b.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((a.lo - b.lo) / 2), 2))) AS km
  FROM r a JOIN r b ON a.flight < b.flight AND a.ts BETWEEN b.ts - INTERVAL 10 SECONDS AND b.ts + INTERVAL 10 SECONDS
                   AND abs(a.alt - b.alt) < 1000
  WHERE a.flight <> '' AND b.flight <> ''
)
SELECT flight_a, flight_b, count(*) AS encounters, min(km) AS min_km, min(ts) AS first_ts
FROM pairs WHERE km <= 9.26 GROUP BY flight_a, flight_b
"""

# The load is counted anew at the start of every report, where alone it can rise.
PEAK_AIRSPACE_LOAD_SQL = LOCATED_POSITIONS_CTE + """
, spans AS (
  SELECT tag, country, "timestamp" AS since,
         least(coalesce(lead("timestamp") OVER (PARTITION BY tag ORDER BY "timestamp", position_id), TIMESTAMPTZ '9999-01-01'),
               "timestamp" + INTERVAL 15 MINUTES) AS until
  FROM located WHERE "timestamp" IS NOT NULL
), loads AS (
  SELECT m.country, m.since, count(*) AS flights
  FROM (SELECT DISTINCT country, since FROM spans WHERE until > since) m
  JOIN spans s ON s.country IS NOT DISTINCT FROM m.country AND s.since <= m.since AND s.until > m.since
  GROUP BY m.country, m.since
)
SELECT country, max(flights) AS peak_flights, arg_min(since, (-flights, since)) AS peak_start FROM loads GROUP BY country
"""

GAZETTEER_DENSITY_BY_CELL_SQL = """
WITH v AS (
  SELECT unnest(range(0, 11)) AS level, round(cos(radians(latitude)) * cos(radians(longitude)), 12) AS x,
         round(cos(radians(latitude)) * sin(radians(longitude)), 12) AS y, round(sin(radians(latitude)), 12) AS z
  FROM places WHERE feature_class = 'P' AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT level::INT AS level, least(floor((x + 1) / 2 * pow(2, level)), pow(2, level) - 1)::INT AS cell_x,
       least(floor((y + 1) / 2 * pow(2, level)), pow(2, level) - 1)::INT AS cell_y,
       least(floor((z + 1) / 2 * pow(2, level)), pow(2, level) - 1)::INT AS cell_z, count(*) AS places
FROM v GROUP BY ALL
"""

REPLAY_TO_CHART_FEED_SQL = LOCATED_POSITIONS_CTE + """
, counted AS (
  SELECT DISTINCT country, tag FROM located
  WHERE (epoch_us("timestamp") - (SELECT min(epoch_us("timestamp")) FROM positions)) % 60000000 <> 0
)
SELECT coalesce(n.name, c.country) AS id, c.datum
FROM (SELECT country, count(*) AS datum FROM counted GROUP BY country) c LEFT JOIN country_names n ON n.country = c.country
"""

RESTATED_DAILY_COUNTS_SQL = LOCATED_POSITIONS_CTE + """
, stored AS (
  SELECT CAST("timestamp" AS DATE) AS day, country, tag,
         CAST(to_timestamp(CAST('0x' || substr(position_id, 1, 8) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS as_of
  FROM located WHERE "timestamp" IS NOT NULL AND regexp_full_match(substr(position_id, 1, 8), '[0-9A-Fa-f]{8}')
)
SELECT d.day, d.country, d.as_of, count(DISTINCT s.tag) + max(CASE WHEN s.tag IS NULL THEN 1 ELSE 0 END) AS flights, count(*) AS reports
FROM (SELECT DISTINCT day, country, as_of FROM stored) d
JOIN stored s ON s.day = d.day AND s.country IS NOT DISTINCT FROM d.country AND s.as_of <= d.as_of
GROUP BY d.day, d.country, d.as_of
"""

GAZETTEER_CUTOFF_EFFECT_SQL = """
WITH pop AS (SELECT * FROM places WHERE feature_class = 'P'),
vpos AS (
  SELECT position_id, lat, lon FROM positions
  WHERE NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180
), scored AS (
  SELECT v.position_id, geonameid, country_code, population,
         pow(sin(radians(latitude - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2) AS h
  FROM vpos v CROSS JOIN pop
), every AS (SELECT position_id, country_code FROM scored QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY h, geonameid) = 1),
cut AS (
  SELECT position_id, country_code FROM scored WHERE population >= 1000
  QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY h, geonameid) = 1
)
SELECT CASE WHEN e.position_id IS NULL THEN 'International Water' ELSE e.country_code END AS country_all,
       CASE WHEN c.position_id IS NULL THEN 'International Water' ELSE c.country_code END AS country_cut, count(*) AS reports
FROM vpos v LEFT JOIN every e USING (position_id) LEFT JOIN cut c USING (position_id) GROUP BY ALL
"""

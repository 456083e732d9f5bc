-- One row per flight key (as in distinct_by_key) with the airport pair merged,
-- path order padded to ten characters and the 12-character geohash by bisection.
WITH RECURSIVE one AS (
SELECT flight_date, airline, airline_code, arrival_airport, arrival_state, departure_airport,
       departure_state, departure_actual, departure_delay, arrival_actual, arrival_delay,
       arrival_schedule, departure_schedule, dc_longitude, dc_latitude, longitude, latitude,
       route, path_order
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY flight_date, airline_code, route
           ORDER BY airline ASC NULLS LAST, arrival_airport ASC NULLS LAST,
                    arrival_state ASC NULLS LAST, departure_airport ASC NULLS LAST,
                    departure_state ASC NULLS LAST, departure_actual ASC NULLS LAST,
                    departure_delay ASC NULLS LAST, arrival_actual ASC NULLS LAST,
                    arrival_delay ASC NULLS LAST, arrival_schedule ASC NULLS LAST,
                    departure_schedule ASC NULLS LAST, dc_longitude ASC NULLS LAST,
                    dc_latitude ASC NULLS LAST, longitude ASC NULLS LAST,
                    latitude ASC NULLS LAST, path_order ASC NULLS LAST) AS rn
  FROM flight_records
) AS ranked
WHERE rn = 1
), valid AS (
  SELECT DISTINCT latitude, longitude FROM one
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), steps(latitude, longitude, n, x0, x1, y0, y1, bits) AS (
  SELECT latitude, longitude, 0, -180::DOUBLE, 180::DOUBLE, -90::DOUBLE, 90::DOUBLE, 0::BIGINT FROM valid
  UNION ALL
  SELECT latitude, longitude, n + 1,
         CASE WHEN longitude >= (x0 + x1) / 2 THEN (x0 + x1) / 2 ELSE x0 END,
         CASE WHEN longitude >= (x0 + x1) / 2 THEN x1 ELSE (x0 + x1) / 2 END,
         CASE WHEN latitude >= (y0 + y1) / 2 THEN (y0 + y1) / 2 ELSE y0 END,
         CASE WHEN latitude >= (y0 + y1) / 2 THEN y1 ELSE (y0 + y1) / 2 END,
         bits * 4 + 2 * CAST(longitude >= (x0 + x1) / 2 AS INTEGER) + CAST(latitude >= (y0 + y1) / 2 AS INTEGER)
  FROM steps WHERE n < 30
), hashed AS (
  SELECT latitude, longitude,
         string_agg(substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((bits >> (55 - 5 * j)) & 31) + 1 AS INTEGER), 1), '' ORDER BY j) AS geohash
  FROM steps, range(12) AS t(j)
  WHERE n = 30
  GROUP BY latitude, longitude
)
SELECT o.flight_date, o.airline, o.airline_code, o.arrival_airport || '-' || o.departure_airport AS airport_pair,
       o.arrival_state, o.departure_state, o.departure_actual, o.departure_delay, o.arrival_actual,
       o.arrival_delay, o.arrival_schedule, o.departure_schedule, o.dc_longitude, o.dc_latitude,
       o.longitude, o.latitude, o.route,
       o.path_order || repeat('0', greatest(10 - length(o.path_order), 0)) AS path_order,
       h.geohash
FROM one AS o
LEFT JOIN hashed AS h ON o.latitude = h.latitude AND o.longitude = h.longitude

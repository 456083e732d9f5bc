-- Each distinct flight coordinate pair with the 12-character geohash, by
-- textbook bisection of the two axes (an independent check of the closed form).
WITH RECURSIVE points AS (
  SELECT latitude, longitude FROM flight_records
), valid AS (
  SELECT DISTINCT latitude, longitude FROM points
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
SELECT p.latitude, p.longitude, h.geohash
FROM (SELECT DISTINCT latitude, longitude FROM flight_records) AS p
LEFT JOIN hashed AS h ON p.latitude = h.latitude AND p.longitude = h.longitude

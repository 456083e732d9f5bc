-- Matched flights and join size per arrival airport.
WITH f AS (
  SELECT arrival_airport AS a, flight_date AS d, count(*) AS nf
  FROM flight_records WHERE arrival_airport IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT airport AS a, weather_date AS d, count(*) AS nw
  FROM weather_obs WHERE airport IS NOT NULL AND weather_date IS NOT NULL GROUP BY 1, 2
)
SELECT f.a AS airport, CAST(sum(f.nf) AS BIGINT) AS n_flights_matched,
       CAST(sum(f.nf * w.nw) AS BIGINT) AS n_pairs
FROM f JOIN w ON f.a = w.a AND f.d = w.d
GROUP BY f.a

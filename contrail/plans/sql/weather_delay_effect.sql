-- Arrival delay by the day's deepest snow at the arrival airport.
WITH snow AS (
  SELECT airport, weather_date, max(snow) AS snow
  FROM weather_obs WHERE airport IS NOT NULL AND weather_date IS NOT NULL
  GROUP BY 1, 2
), banded AS (
  SELECT f.arrival_delay,
         CASE WHEN s.snow IS NULL THEN 'unknown' WHEN s.snow <= 0 THEN 'none'
              WHEN s.snow <= 5 THEN 'light' ELSE 'heavy' END AS snow_band
  FROM (SELECT DISTINCT * FROM flight_records) AS f
  LEFT JOIN snow AS s ON f.arrival_airport = s.airport AND f.flight_date = s.weather_date
  WHERE f.arrival_delay IS NOT NULL
)
SELECT snow_band, count(*) AS n_flights, avg(arrival_delay) AS mean_arrival_delay,
       sum(CASE WHEN arrival_delay >= 15 THEN 1 ELSE 0 END) / count(*) AS delayed_share
FROM banded
GROUP BY 1

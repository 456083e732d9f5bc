-- Hours with scheduled departures in which no flight line was received.
WITH scheduled AS (
  SELECT CAST(flight_date AS TIMESTAMP) + to_hours(departure_schedule // 100) AS hour_start, count(*) AS n_scheduled
  FROM (SELECT DISTINCT * FROM flight_records)
  WHERE flight_date IS NOT NULL AND departure_schedule BETWEEN 0 AND 2359 AND departure_schedule % 100 < 60
  GROUP BY ALL
)
SELECT hour_start, n_scheduled FROM scheduled
WHERE hour_start NOT IN (SELECT date_trunc('hour', received_at) FROM flight_files WHERE received_at IS NOT NULL)

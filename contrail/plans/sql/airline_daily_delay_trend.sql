-- Per airline and flight date: number and mean of arrival delays in the seven calendar days that end on it.
WITH flights AS (
  SELECT DISTINCT * FROM flight_records
), days AS (
  SELECT DISTINCT airline, flight_date FROM flights WHERE flight_date IS NOT NULL
)
SELECT d.airline, d.flight_date, count(f.arrival_delay) AS n_delays_7d, avg(f.arrival_delay) AS mean_delay_7d
FROM days d JOIN flights f
  ON f.airline IS NOT DISTINCT FROM d.airline AND f.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.airline, d.flight_date

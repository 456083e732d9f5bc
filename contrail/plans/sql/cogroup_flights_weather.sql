-- Per (airport, date) on either side: sizes and sorted values of both sides.
WITH f AS (
  SELECT arrival_airport AS airport, flight_date, count(*) AS n_flights,
         list_sort(list(airline) FILTER (WHERE airline IS NOT NULL)) AS airlines
  FROM flight_records GROUP BY 1, 2
), w AS (
  SELECT airport, weather_date AS flight_date, count(*) AS n_weather,
         list_sort(list(obs_time) FILTER (WHERE obs_time IS NOT NULL)) AS obs_times
  FROM weather_obs GROUP BY 1, 2
)
SELECT coalesce(f.airport, w.airport) AS airport,
       coalesce(f.flight_date, w.flight_date) AS flight_date,
       coalesce(f.n_flights, 0) AS n_flights,
       coalesce(w.n_weather, 0) AS n_weather,
       coalesce(f.airlines, []::VARCHAR[]) AS airlines,
       coalesce(w.obs_times, []::INTEGER[]) AS obs_times
FROM f FULL OUTER JOIN w ON f.airport = w.airport AND f.flight_date = w.flight_date

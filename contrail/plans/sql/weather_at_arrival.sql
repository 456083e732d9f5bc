-- Each flight with the latest reading at its arrival airport in the 24 hours before it was due.
WITH flights AS (
  SELECT *, row_number() OVER () AS n,
         arrival_schedule BETWEEN 0 AND 2359 AND arrival_schedule % 100 < 60 AS has_arrival,
         departure_schedule BETWEEN 0 AND 2359 AND departure_schedule % 100 < 60
           AND departure_schedule > arrival_schedule AS overnight
  FROM flight_records
), due AS (
  SELECT *, CASE WHEN has_arrival THEN CAST(flight_date AS TIMESTAMP)
                   + to_minutes(arrival_schedule // 100 * 60 + arrival_schedule % 100)
                   + CASE WHEN overnight THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END END AS due_at
  FROM flights
), readings AS (
  SELECT airport, temperature, snow, wind,
         CAST(weather_date AS TIMESTAMP) + to_minutes(obs_time // 100 * 60 + obs_time % 100) AS reading_at
  FROM weather_obs
  WHERE obs_time BETWEEN 0 AND 2359 AND obs_time % 100 < 60
)
SELECT flight_date, airline, airline_code, arrival_airport, arrival_state, departure_airport, departure_state,
       departure_actual, departure_delay, arrival_actual, arrival_delay, arrival_schedule, departure_schedule,
       dc_longitude, dc_latitude, longitude, latitude, route, path_order, reading_at, temperature, snow, wind
FROM due LEFT JOIN readings
  ON airport = arrival_airport AND reading_at <= due_at AND reading_at >= due_at - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY n ORDER BY reading_at DESC NULLS LAST, temperature ASC NULLS LAST,
                           snow ASC NULLS LAST, wind ASC NULLS LAST) = 1

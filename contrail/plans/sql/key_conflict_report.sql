-- Flight keys with two or more different rows.
WITH variants AS (
  SELECT flight_date, airline, airline_code, arrival_airport, arrival_state, departure_airport, departure_state, departure_actual, departure_delay, arrival_actual, arrival_delay, arrival_schedule, departure_schedule, dc_longitude, dc_latitude, longitude, latitude, route, path_order, count(*) AS c
  FROM flight_records
  GROUP BY flight_date, airline, airline_code, arrival_airport, arrival_state, departure_airport, departure_state, departure_actual, departure_delay, arrival_actual, arrival_delay, arrival_schedule, departure_schedule, dc_longitude, dc_latitude, longitude, latitude, route, path_order
)
SELECT flight_date, airline_code, route, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM variants
GROUP BY flight_date, airline_code, route
HAVING count(*) >= 2

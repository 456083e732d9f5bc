-- One flight per (flight_date, airline_code, route): the first row when
-- ordered by the other 16 columns, ascending, nulls last.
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

-- One copy of each identical flight row.
SELECT DISTINCT flight_date, airline, airline_code, arrival_airport, arrival_state, departure_airport, departure_state, departure_actual, departure_delay, arrival_actual, arrival_delay, arrival_schedule, departure_schedule, dc_longitude, dc_latitude, longitude, latitude, route, path_order
FROM flight_records

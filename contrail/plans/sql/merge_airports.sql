-- The arrival airport replaced by 'arrival-departure'; departure airport dropped.
SELECT flight_date, airline, airline_code, arrival_airport || '-' || departure_airport AS airport_pair,
       arrival_state, departure_state, departure_actual, departure_delay, arrival_actual,
       arrival_delay, arrival_schedule, departure_schedule, dc_longitude, dc_latitude, longitude,
       latitude, route, path_order
FROM flight_records

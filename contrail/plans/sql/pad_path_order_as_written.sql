-- Path order followed by (10 - length of the airport pair) zeros; null when
-- path order or either airport is null.
SELECT path_order, arrival_airport || '-' || departure_airport AS airport_pair,
       CASE WHEN path_order IS NULL OR arrival_airport IS NULL OR departure_airport IS NULL THEN NULL
            ELSE path_order || repeat('0', greatest(10 - length(arrival_airport || '-' || departure_airport), 0))
       END AS padded
FROM flight_records

-- The four text keys, with dates printed yyyy/M/d.
SELECT airline || ' ' || strftime(flight_date, '%Y/%-m/%-d') AS count_key,
       arrival_airport || '-' || strftime(flight_date, '%Y/%-m/%-d') AS join_key,
       strftime(flight_date, '%Y/%-m/%-d') || ',' || airline_code || ',' || route AS dedup_key,
       strftime(flight_date, '%Y/%-m/%-d') || airline_code || route AS dedup_key_plain
FROM flight_records

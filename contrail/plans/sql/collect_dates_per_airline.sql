-- Every flight date of each airline, sorted, repeats kept.
SELECT airline,
       CAST(count(flight_date) AS INTEGER) AS n,
       coalesce(list_sort(list(flight_date) FILTER (WHERE flight_date IS NOT NULL)), []::DATE[]) AS dates
FROM flight_records
GROUP BY airline

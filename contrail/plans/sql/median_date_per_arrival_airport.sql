-- Exact lower and upper middle flight date per arrival_airport, by sorting and indexing.
WITH s AS (
  SELECT arrival_airport, flight_date,
         row_number() OVER (PARTITION BY arrival_airport ORDER BY flight_date) AS rn,
         count(*) OVER (PARTITION BY arrival_airport) AS n
  FROM flight_records
  WHERE flight_date IS NOT NULL
)
SELECT arrival_airport, n,
       min(flight_date) FILTER (WHERE rn = (n + 1) // 2) AS median_lo,
       min(flight_date) FILTER (WHERE rn = n // 2 + 1) AS median_hi
FROM s
GROUP BY arrival_airport, n

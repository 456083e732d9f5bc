-- Exact lower and upper middle flight date per airline, by sorting and indexing.
WITH s AS (
  SELECT airline, flight_date,
         row_number() OVER (PARTITION BY airline ORDER BY flight_date) AS rn,
         count(*) OVER (PARTITION BY airline) AS n
  FROM flight_records
  WHERE flight_date IS NOT NULL
)
SELECT airline, n,
       min(flight_date) FILTER (WHERE rn = (n + 1) // 2) AS median_lo,
       min(flight_date) FILTER (WHERE rn = n // 2 + 1) AS median_hi
FROM s
GROUP BY airline, n

-- Each flight's arrival airport with its first position in the arrival priority list.
WITH listed AS (
  SELECT unnest(keys) AS key, generate_subscripts(keys, 1) AS pos
  FROM key_orders WHERE list_name = 'arrival_priority'
), ranks AS (
  SELECT key, CAST(min(pos) AS BIGINT) AS key_rank FROM listed WHERE key IS NOT NULL GROUP BY key
)
SELECT f.arrival_airport, r.key_rank
FROM flight_records AS f LEFT JOIN ranks AS r ON f.arrival_airport = r.key

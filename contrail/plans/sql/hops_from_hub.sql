-- Fewest directed flight legs from the first airport of the arrival priority list.
WITH RECURSIVE src AS (
  SELECT keys[1] AS id FROM key_orders WHERE list_name = 'arrival_priority'
), e AS (
  SELECT DISTINCT departure_airport AS src, arrival_airport AS dst FROM flight_records
  WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND departure_airport <> arrival_airport
), n AS (
  SELECT count(*) AS n FROM (SELECT src FROM e UNION SELECT dst FROM e) AS ids
), walk(id, hops) AS (
  SELECT id, 0 FROM src WHERE id IS NOT NULL
  UNION
  SELECT e.dst, w.hops + 1 FROM walk AS w JOIN e ON e.src = w.id WHERE w.hops < (SELECT n FROM n)
)
SELECT id AS airport, CAST(min(hops) AS INTEGER) AS hops
FROM walk
GROUP BY id

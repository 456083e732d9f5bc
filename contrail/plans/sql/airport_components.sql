-- Each airport with the smallest airport code reachable over undirected flight edges.
WITH RECURSIVE v AS (
  SELECT departure_airport AS id FROM flight_records WHERE departure_airport IS NOT NULL
  UNION
  SELECT arrival_airport FROM flight_records WHERE arrival_airport IS NOT NULL
), e AS (
  SELECT departure_airport AS src, arrival_airport AS dst FROM flight_records
  WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND departure_airport <> arrival_airport
  UNION
  SELECT arrival_airport, departure_airport FROM flight_records
  WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL AND departure_airport <> arrival_airport
), reach(a, b) AS (
  SELECT id, id FROM v
  UNION
  SELECT r.a, e.dst FROM reach AS r JOIN e ON r.b = e.src
)
SELECT a AS airport, min(b) AS component
FROM reach
GROUP BY a

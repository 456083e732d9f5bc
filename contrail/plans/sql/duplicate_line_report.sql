-- Flight data line texts occurring two or more times.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
)
SELECT text AS line, count(*) AS copies, count(DISTINCT file_name) AS n_files,
       min(received_at) AS first_received_at
FROM lines
WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)
GROUP BY text
HAVING count(*) >= 2

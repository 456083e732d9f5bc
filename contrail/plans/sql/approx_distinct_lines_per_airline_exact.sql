-- Exact data-line and distinct-line counts per airline, to bound the estimate.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
)
SELECT fields[2] AS airline, count(*) AS n_lines, count(DISTINCT text) AS n_distinct
FROM lines
WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)
GROUP BY fields[2]

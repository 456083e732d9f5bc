-- '{airline}: {count}' over distinct flight data lines.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
), distinct_lines AS (
  SELECT DISTINCT text, fields FROM lines WHERE length(text) > 0
), data AS (
  SELECT * FROM distinct_lines WHERE coalesce(fields[2] <> 'Airline', TRUE)
)
SELECT coalesce(fields[2], '') || ': ' || CAST(count(*) AS VARCHAR) AS value
FROM data
GROUP BY fields[2]

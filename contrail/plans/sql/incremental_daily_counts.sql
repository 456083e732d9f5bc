-- Distinct flight data line texts counted per (field 1, parsed field 0), over all files at once.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
), data AS (
  SELECT DISTINCT text, fields[2] AS airline, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS flight_date
  FROM lines WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)
)
SELECT airline, flight_date, count(*) AS n_flights
FROM data
GROUP BY airline, flight_date

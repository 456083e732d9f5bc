-- Flight lines that are neither empty nor headers.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
)
SELECT text AS value FROM lines WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)

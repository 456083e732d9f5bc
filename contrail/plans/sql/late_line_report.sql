-- Flight data lines received three or more whole days after their flight date.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
), dated AS (
  SELECT file_name, line_no, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS flight_date, received_at
  FROM lines WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)
)
SELECT file_name, line_no, flight_date, received_at,
       CAST(datediff('day', flight_date, received_at) AS INTEGER) AS lateness_days
FROM dated
WHERE flight_date IS NOT NULL AND datediff('day', flight_date, received_at) >= 3

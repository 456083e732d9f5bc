-- '{airline} {date}: {count}' over distinct flight data lines.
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
), keyed AS (
  SELECT fields[2] AS airline, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS d FROM data
)
SELECT coalesce(airline, '') || ' ' || coalesce(strftime(d, '%Y/%-m/%-d'), '') || ': ' || CAST(count(*) AS VARCHAR) AS value
FROM keyed
GROUP BY airline, d

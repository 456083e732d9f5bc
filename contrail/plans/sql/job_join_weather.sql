-- '{airport}-{date}<TAB>{flight line}<TAB>{weather line}' for every matching pair.
WITH fl AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS fields, regexp_replace(line, '\r$', '') AS text
  FROM flight_files
), wl AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS fields, regexp_replace(line, '\r$', '') AS text
  FROM weather_files
), f AS (
  SELECT fields[4] AS airport, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS d, text FROM fl WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)
), w AS (
  SELECT fields[2] AS airport, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS d, text FROM wl WHERE length(text) > 0 AND coalesce(fields[1] <> 'Date', TRUE)
)
SELECT f.airport || '-' || strftime(f.d, '%Y/%-m/%-d') || chr(9) || f.text || chr(9) || w.text AS value
FROM f JOIN w ON f.airport = w.airport AND f.d = w.d

-- Distinct header lines (no digit) with the airports merged and the geohash column appended.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
), headers AS (
  SELECT DISTINCT text, fields FROM lines WHERE length(text) > 0 AND NOT regexp_matches(text, '[0-9]')
)
SELECT array_to_string(list_concat([coalesce(fields[1], ''), coalesce(fields[2], ''), coalesce(fields[3], ''),
                                    coalesce(fields[4], '') || '-' || coalesce(fields[6], ''), coalesce(fields[5], '')],
                                   fields[7:], ['GEOHASH_LATITUDE_LONGTITUDE']), ',') AS value
FROM headers

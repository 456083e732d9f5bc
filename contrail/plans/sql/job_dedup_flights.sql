-- Per (field 0, field 2, field 17) text key, the smallest non-empty line.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
)
SELECT min(text) AS value
FROM lines
WHERE length(text) > 0
GROUP BY fields[1], fields[3], fields[18]

-- Every flight line, marked as data when it holds an ASCII digit.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
)
SELECT text AS value, regexp_matches(text, '[0-9]') AS is_data FROM lines

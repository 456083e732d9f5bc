-- Middle flight date(s) per airline, by sorting and indexing.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
), dated AS (
  SELECT fields[2] AS airline, CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS d
  FROM lines WHERE length(text) > 0 AND coalesce(fields[1] <> 'Date', TRUE)
), s AS (
  SELECT airline, d, row_number() OVER (PARTITION BY airline ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY airline) AS n
  FROM dated WHERE d IS NOT NULL
), m AS (
  SELECT airline, n, min(d) FILTER (WHERE rn = (n + 1) // 2) AS lo, min(d) FILTER (WHERE rn = n // 2 + 1) AS hi
  FROM s GROUP BY airline, n
)
SELECT coalesce(airline, '') || ' : ' ||
       CASE WHEN n % 2 = 1 THEN strftime(lo, '%Y/%-m/%-d')
            ELSE strftime(lo, '%Y/%-m/%-d') || ' ' || strftime(hi, '%Y/%-m/%-d') END AS value
FROM m

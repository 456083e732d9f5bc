-- Per landed flight file: time span, header, empty, valid and invalid lines, CR endings.
WITH norm AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS text,
         suffix(line, chr(13)) AS crlf
  FROM flight_files
), lines AS (
  SELECT *, string_split(text, ',') AS fields FROM norm
), kinds AS (
  SELECT file_name, received_at, crlf,
         length(text) = 0 AS is_empty,
         length(text) > 0 AND coalesce(fields[2] = 'Airline', FALSE) AS is_header,
         (CASE WHEN len(fields) < 19 THEN 'too_few_fields'
            WHEN (CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END) IS NULL THEN 'bad_date'
            WHEN (CASE WHEN regexp_full_match(trim(fields[8]), '-?[0-9]+') THEN TRY_CAST(trim(fields[8]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[9]), '-?[0-9]+') THEN TRY_CAST(trim(fields[9]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[10]), '-?[0-9]+') THEN TRY_CAST(trim(fields[10]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[11]), '-?[0-9]+') THEN TRY_CAST(trim(fields[11]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[12]), '-?[0-9]+') THEN TRY_CAST(trim(fields[12]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[13]), '-?[0-9]+') THEN TRY_CAST(trim(fields[13]) AS INTEGER) END) IS NULL THEN 'bad_integer'
            WHEN (CASE WHEN regexp_full_match(trim(fields[14]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[14]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[15]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[15]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[16]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[16]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[17]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[17]) AS DOUBLE) END) IS NULL THEN 'bad_number'
            WHEN NOT ((CASE WHEN regexp_full_match(trim(fields[15]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[15]) AS DOUBLE) END) BETWEEN -90 AND 90) OR NOT ((CASE WHEN regexp_full_match(trim(fields[17]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[17]) AS DOUBLE) END) BETWEEN -90 AND 90) OR NOT ((CASE WHEN regexp_full_match(trim(fields[14]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[14]) AS DOUBLE) END) BETWEEN -180 AND 180) OR NOT ((CASE WHEN regexp_full_match(trim(fields[16]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[16]) AS DOUBLE) END) BETWEEN -180 AND 180) THEN 'coordinate_out_of_range' END) IS NULL AS is_valid
  FROM lines
)
SELECT file_name, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS n_lines,
       CAST(sum(CASE WHEN is_header THEN 1 ELSE 0 END) AS BIGINT) AS n_header,
       CAST(sum(CASE WHEN is_empty THEN 1 ELSE 0 END) AS BIGINT) AS n_empty,
       CAST(sum(CASE WHEN NOT is_empty AND NOT is_header AND is_valid THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       CAST(sum(CASE WHEN NOT is_empty AND NOT is_header AND NOT is_valid THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid,
       bool_or(crlf) AS crlf
FROM kinds
GROUP BY file_name

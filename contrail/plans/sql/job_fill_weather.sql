-- Weather of every airport and day with arrivals, from the nearest airport with readings where it has none.
WITH valid_flights AS (
  WITH norm AS (
    SELECT file_name, line_no, received_at, line,
           regexp_replace(line, '\r$', '') AS text,
           suffix(line, chr(13)) AS crlf
    FROM flight_files
  ), lines AS (
    SELECT *, string_split(text, ',') AS fields FROM norm
  )
  SELECT file_name, line_no, received_at,
         CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS flight_date,
         fields[2] AS airline,
         fields[3] AS airline_code,
         fields[4] AS arrival_airport,
         fields[5] AS arrival_state,
         fields[6] AS departure_airport,
         fields[7] AS departure_state,
         CASE WHEN regexp_full_match(trim(fields[8]), '-?[0-9]+') THEN TRY_CAST(trim(fields[8]) AS INTEGER) END AS departure_actual,
         CASE WHEN regexp_full_match(trim(fields[9]), '-?[0-9]+') THEN TRY_CAST(trim(fields[9]) AS INTEGER) END AS departure_delay,
         CASE WHEN regexp_full_match(trim(fields[10]), '-?[0-9]+') THEN TRY_CAST(trim(fields[10]) AS INTEGER) END AS arrival_actual,
         CASE WHEN regexp_full_match(trim(fields[11]), '-?[0-9]+') THEN TRY_CAST(trim(fields[11]) AS INTEGER) END AS arrival_delay,
         CASE WHEN regexp_full_match(trim(fields[12]), '-?[0-9]+') THEN TRY_CAST(trim(fields[12]) AS INTEGER) END AS arrival_schedule,
         CASE WHEN regexp_full_match(trim(fields[13]), '-?[0-9]+') THEN TRY_CAST(trim(fields[13]) AS INTEGER) END AS departure_schedule,
         CASE WHEN regexp_full_match(trim(fields[14]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[14]) AS DOUBLE) END AS dc_longitude,
         CASE WHEN regexp_full_match(trim(fields[15]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[15]) AS DOUBLE) END AS dc_latitude,
         CASE WHEN regexp_full_match(trim(fields[16]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[16]) AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(trim(fields[17]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[17]) AS DOUBLE) END AS latitude,
         fields[18] AS route,
         fields[19] AS path_order
  FROM lines
  WHERE length(text) > 0 AND coalesce(fields[2] <> 'Airline', TRUE)
    AND (CASE WHEN len(fields) < 19 THEN 'too_few_fields'
              WHEN (CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END) IS NULL THEN 'bad_date'
              WHEN (CASE WHEN regexp_full_match(trim(fields[8]), '-?[0-9]+') THEN TRY_CAST(trim(fields[8]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[9]), '-?[0-9]+') THEN TRY_CAST(trim(fields[9]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[10]), '-?[0-9]+') THEN TRY_CAST(trim(fields[10]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[11]), '-?[0-9]+') THEN TRY_CAST(trim(fields[11]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[12]), '-?[0-9]+') THEN TRY_CAST(trim(fields[12]) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[13]), '-?[0-9]+') THEN TRY_CAST(trim(fields[13]) AS INTEGER) END) IS NULL THEN 'bad_integer'
              WHEN (CASE WHEN regexp_full_match(trim(fields[14]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[14]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[15]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[15]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[16]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[16]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[17]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[17]) AS DOUBLE) END) IS NULL THEN 'bad_number'
              WHEN NOT ((CASE WHEN regexp_full_match(trim(fields[15]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[15]) AS DOUBLE) END) BETWEEN -90 AND 90) OR NOT ((CASE WHEN regexp_full_match(trim(fields[17]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[17]) AS DOUBLE) END) BETWEEN -90 AND 90) OR NOT ((CASE WHEN regexp_full_match(trim(fields[14]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[14]) AS DOUBLE) END) BETWEEN -180 AND 180) OR NOT ((CASE WHEN regexp_full_match(trim(fields[16]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[16]) AS DOUBLE) END) BETWEEN -180 AND 180) THEN 'coordinate_out_of_range' END) IS NULL
), valid_weather AS (
  WITH norm AS (
    SELECT file_name, line_no, received_at, line,
           regexp_replace(line, '\r$', '') AS text,
           suffix(line, chr(13)) AS crlf
    FROM weather_files
  ), lines AS (
    SELECT *, string_split(text, ',') AS fields FROM norm
  )
  SELECT file_name, line_no, received_at,
         CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END AS weather_date,
         fields[2] AS airport,
         CASE WHEN regexp_full_match(trim(fields[3]), '-?[0-9]+') THEN TRY_CAST(trim(fields[3]) AS INTEGER) END AS obs_time,
         CASE WHEN regexp_full_match(trim(fields[4]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[4]) AS DOUBLE) END AS temperature,
         CASE WHEN regexp_full_match(trim(fields[5]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[5]) AS DOUBLE) END AS snow,
         CASE WHEN regexp_full_match(trim(fields[6]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[6]) AS DOUBLE) END AS wind
  FROM lines
  WHERE length(text) > 0 AND coalesce(fields[1] <> 'Date', TRUE)
    AND (CASE WHEN len(fields) < 5 THEN 'too_few_fields'
              WHEN (CASE WHEN regexp_full_match(fields[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(fields[1], '%Y/%m/%d') AS DATE) END) IS NULL THEN 'bad_date'
              WHEN (CASE WHEN regexp_full_match(trim(fields[3]), '-?[0-9]+') THEN TRY_CAST(trim(fields[3]) AS INTEGER) END) IS NULL THEN 'bad_integer'
              WHEN (CASE WHEN regexp_full_match(trim(fields[4]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[4]) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(fields[5]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[5]) AS DOUBLE) END) IS NULL OR (fields[6] IS NOT NULL AND length(fields[6]) > 0 AND (CASE WHEN regexp_full_match(trim(fields[6]), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fields[6]) AS DOUBLE) END) IS NULL) THEN 'bad_number' END) IS NULL
), flights AS (
  SELECT DISTINCT * EXCLUDE (file_name, line_no, received_at) FROM valid_flights
), places AS (
  SELECT departure_airport AS airport, dc_latitude AS latitude, dc_longitude AS longitude
  FROM (SELECT departure_airport, dc_latitude, dc_longitude,
               row_number() OVER (PARTITION BY departure_airport ORDER BY count(*) DESC, dc_latitude, dc_longitude) AS place
        FROM flights GROUP BY departure_airport, dc_latitude, dc_longitude)
  WHERE place = 1
), readings AS (
  SELECT airport, weather_date, min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(snow) AS max_snow
  FROM valid_weather GROUP BY ALL
), days AS (
  SELECT DISTINCT arrival_airport AS airport, flight_date AS weather_date FROM flights
), offers AS (
  SELECT d.airport, d.weather_date, r.airport AS source_airport,
         CASE WHEN r.airport = d.airport THEN 0 ELSE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(q.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(q.longitude - p.longitude) / 2), 2)))) END AS distance_km,
         min_temperature, max_temperature, max_snow
  FROM days d JOIN readings r USING (weather_date) LEFT JOIN places p ON p.airport = d.airport LEFT JOIN places q ON q.airport = r.airport
  WHERE r.airport = d.airport OR (p.airport IS NOT NULL AND q.airport IS NOT NULL)
), nearest AS (
  SELECT *, row_number() OVER (PARTITION BY airport, weather_date
                               ORDER BY source_airport <> airport, distance_km, source_airport) AS place
  FROM offers
)
SELECT airport, weather_date, source_airport, distance_km, min_temperature, max_temperature, max_snow
FROM days LEFT JOIN (SELECT * FROM nearest WHERE place = 1) USING (airport, weather_date)

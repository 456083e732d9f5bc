-- One reading per (airport, weather_date, obs_time): the lowest temperature,
-- then snow, then wind, nulls last.
SELECT weather_date, airport, obs_time, temperature, snow, wind
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY airport, weather_date, obs_time
           ORDER BY temperature ASC NULLS LAST, snow ASC NULLS LAST, wind ASC NULLS LAST) AS rn
  FROM weather_obs
) AS ranked
WHERE rn = 1

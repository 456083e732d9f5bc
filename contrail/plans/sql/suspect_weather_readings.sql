-- Readings far from the median temperature of their airport and calendar month, by the median distance from it.
WITH readings AS (
  SELECT DISTINCT * FROM weather_obs
  WHERE airport IS NOT NULL AND weather_date IS NOT NULL AND isfinite(temperature)
), normal AS (
  SELECT airport, month(weather_date) AS m, median(temperature) AS normal_temperature
  FROM readings GROUP BY ALL HAVING count(*) >= 10
), away AS (
  SELECT r.*, m, normal_temperature, abs(temperature - normal_temperature) AS distance
  FROM readings r JOIN normal n ON r.airport = n.airport AND month(r.weather_date) = n.m
), spreads AS (
  SELECT airport, m, greatest(median(distance), 1) AS spread FROM away GROUP BY ALL
)
SELECT weather_date, a.airport, obs_time, temperature, snow, wind, normal_temperature, spread
FROM away a JOIN spreads s ON a.airport = s.airport AND a.m = s.m
WHERE distance > 5 * spread + 0.000001

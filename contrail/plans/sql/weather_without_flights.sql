-- Observations at an airport and date where no flight arrived.
SELECT w.*
FROM weather_obs AS w
WHERE NOT EXISTS (SELECT 1 FROM flight_records AS f
                  WHERE f.arrival_airport = w.airport AND f.flight_date = w.weather_date)

-- Flights with no observation at their arrival airport on their date.
SELECT f.*
FROM flight_records AS f
WHERE NOT EXISTS (SELECT 1 FROM weather_obs AS w
                  WHERE w.airport = f.arrival_airport AND w.weather_date = f.flight_date)

-- Every flight paired with every observation at its arrival airport on its date.
SELECT f.*, w.*
FROM flight_records AS f
JOIN weather_obs AS w ON f.arrival_airport = w.airport AND f.flight_date = w.weather_date

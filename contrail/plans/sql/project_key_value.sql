-- (airline, flight_date, 1) per flight row.
SELECT airline, flight_date, 1 AS one FROM flight_records

-- Punctuality per route and month over distinct flights.
SELECT route, CAST(date_trunc('month', flight_date) AS DATE) AS month,
       count(*) AS n_flights, count(arrival_delay) AS n_with_delay,
       avg(arrival_delay) AS mean_arrival_delay,
       CASE WHEN count(arrival_delay) > 0
            THEN sum(CASE WHEN arrival_delay < 15 THEN 1 ELSE 0 END) / count(arrival_delay) END AS on_time_share,
       max(arrival_delay) AS max_arrival_delay
FROM (SELECT DISTINCT * FROM flight_records) AS d
GROUP BY 1, 2

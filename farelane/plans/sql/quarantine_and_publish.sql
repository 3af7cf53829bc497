WITH counted AS (SELECT *, count(*) OVER (PARTITION BY key) AS copies FROM history)
SELECT pickup_year, pickup_year_month, count(*) FILTER (copies = 1) AS total_ride,
       avg(fare) FILTER (copies = 1) AS average_fare_amount,
       (sum(fare) FILTER (copies = 1))::DOUBLE AS total_fare_amount,
       count(*) FILTER (copies > 1) AS quarantined_rows
FROM counted
GROUP BY ALL

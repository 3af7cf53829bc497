WITH days AS (
  SELECT pickup_time::DATE AS ride_date, count(*) AS total_ride,
         sum(fare) AS takings, count(fare) AS fares
  FROM history
  WHERE pickup_time IS NOT NULL
  GROUP BY ALL
)
SELECT ride_date, total_ride, (sum(total_ride) OVER week)::BIGINT AS rides_7d,
       (sum(takings) OVER week)::DOUBLE / nullif(sum(fares) OVER week, 0) AS average_fare_7d,
       (sum(takings) OVER month_so_far)::DOUBLE AS month_to_date_fare
FROM days
WINDOW week AS (ORDER BY ride_date RANGE INTERVAL 6 DAYS PRECEDING),
       month_so_far AS (PARTITION BY date_trunc('month', ride_date) ORDER BY ride_date)

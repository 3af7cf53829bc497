WITH slots AS (
  SELECT (range // 24 + 1)::INTEGER AS day_of_week, (range % 24)::INTEGER AS hour_of_day
  FROM range(168)
)
SELECT day_of_week, hour_of_day, count(pickup_time) AS total_ride,
       avg(fare) AS average_fare_amount, sum(fare)::DOUBLE AS total_fare_amount,
       count(pickup_time) / nullif(sum(count(pickup_time)) OVER (), 0) AS ride_share
FROM slots
LEFT JOIN history ON isodow(pickup_time) = day_of_week AND hour(pickup_time) = hour_of_day
GROUP BY day_of_week, hour_of_day

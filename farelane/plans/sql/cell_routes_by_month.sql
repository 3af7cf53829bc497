SELECT pickup_year, pickup_year_month, pickup_x, pickup_y, dropoff_x, dropoff_y,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount
FROM history
WHERE pickup_usable AND dropoff_usable
GROUP BY ALL

WITH routes AS (
  SELECT pickup_year, pickup_year_month,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         count(*) AS total_ride, avg(fare) AS average_fare_amount,
         sum(fare)::DOUBLE AS total_fare_amount
  FROM history
  GROUP BY ALL
)
SELECT *, rank() OVER busiest AS route_rank
FROM routes
WINDOW busiest AS (PARTITION BY pickup_year, pickup_year_month ORDER BY total_ride DESC)

WITH hours AS (
  SELECT pickup_year, pickup_year_month, pickup_date, pickup_hour,
         count(*) AS rides, sum(fare) AS takings
  FROM history
  GROUP BY ALL
)
SELECT pickup_year, pickup_year_month, pickup_date,
       sum(rides)::BIGINT AS total_ride, sum(takings)::DOUBLE AS total_fare_amount,
       count(*) AS active_hours, first(pickup_hour ORDER BY rides DESC, pickup_hour) AS peak_hour,
       max(rides) AS peak_rides
FROM hours
GROUP BY ALL

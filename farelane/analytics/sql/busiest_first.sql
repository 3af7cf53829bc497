WITH report AS (
  SELECT pickup_year, pickup_year_month, pickup_date, pickup_hour,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         count(*) AS total_ride
  FROM stored_trips
  GROUP BY ALL
)
SELECT *, row_number() OVER busiest AS sort_position,
       (sum(total_ride) OVER busiest)::BIGINT AS running_rides
FROM report
WINDOW busiest AS (
  ORDER BY total_ride DESC, pickup_year, pickup_year_month, pickup_date, pickup_hour,
           pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
)

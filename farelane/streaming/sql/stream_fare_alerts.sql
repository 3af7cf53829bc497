WITH usual AS (
  SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, count(*) AS history_rides,
         list_sort(list(fare))[(count(*) + 1) // 2] AS median
  FROM history
  WHERE fare > 0 AND pickup_usable AND dropoff_usable
  GROUP BY ALL
)
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count,
       median::DOUBLE AS usual_fare, history_rides
FROM incoming JOIN usual USING (pickup_x, pickup_y, dropoff_x, dropoff_y)
WHERE pickup_usable AND dropoff_usable AND history_rides >= 5 AND fare > 3 * median::DECIMAL(20, 4)

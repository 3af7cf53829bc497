WITH routes AS (
  SELECT pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         count(*) AS route_fares,
         list_sort(list(fare))[(25 * count(*) + 99) // 100]::DECIMAL(24, 4) AS q1,
         list_sort(list(fare))[(75 * count(*) + 99) // 100]::DECIMAL(24, 4) AS q3
  FROM history
  WHERE fare IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count,
       q1::DOUBLE AS lower_quartile, q3::DOUBLE AS upper_quartile, route_fares
FROM history NATURAL JOIN routes
WHERE fare < q1 - 3 * (q3 - q1) OR fare > q3 + 3 * (q3 - q1)

WITH rides AS MATERIALIZED (
  SELECT row_number() OVER () AS id, epoch(pickup_time)::BIGINT AS second, *
  FROM history
  WHERE pickup_time IS NOT NULL AND pickup_usable AND dropoff_usable
)
SELECT a.key, a.fare_amount, a.pickup_datetime, a.pickup_longitude, a.pickup_latitude,
       a.dropoff_longitude, a.dropoff_latitude, a.passenger_count,
       count(*) AS partner_count, min(abs(a.second - b.second)) AS nearest_seconds
FROM rides a JOIN rides b USING (pickup_x, pickup_y, dropoff_x, dropoff_y)
WHERE a.id <> b.id AND abs(a.second - b.second) <= 300
GROUP BY ALL

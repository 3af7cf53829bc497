WITH windowed AS (
  SELECT time_bucket(INTERVAL 15 MINUTES, pickup_time) - to_minutes(unnest([0, 15, 30, 45]))
           AS window_start, *
  FROM incoming
  WHERE pickup_usable AND pickup_time IS NOT NULL
)
SELECT window_start, pickup_x AS cell_x, pickup_y AS cell_y,
       count(*) AS total_ride, sum(fare)::DOUBLE AS total_fare_amount
FROM windowed
GROUP BY ALL

WITH pickups AS (
  SELECT pickup_x AS cell_x, pickup_y AS cell_y, pickup_time,
         pickup_time - lag(pickup_time) OVER in_order > INTERVAL 30 MINUTES AS opens
  FROM incoming
  WHERE pickup_usable AND pickup_time IS NOT NULL
  WINDOW in_order AS (PARTITION BY pickup_x, pickup_y ORDER BY pickup_time)
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cell_x, cell_y ORDER BY pickup_time) AS burst
  FROM pickups
)
SELECT cell_x, cell_y, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
       count(*) AS total_ride
FROM numbered
GROUP BY cell_x, cell_y, burst

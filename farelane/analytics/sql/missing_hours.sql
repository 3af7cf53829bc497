WITH hours AS (
  SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS total_ride
  FROM history
  WHERE pickup_time IS NOT NULL
  GROUP BY ALL
)
SELECT lag(hour_start) OVER in_order + INTERVAL 1 HOUR AS gap_start, hour_start AS gap_end,
       date_diff('hour', lag(hour_start) OVER in_order, hour_start) - 1 AS missing_hours,
       lag(total_ride) OVER in_order AS rides_before, total_ride AS rides_after
FROM hours
WINDOW in_order AS (ORDER BY hour_start)
QUALIFY missing_hours > 0

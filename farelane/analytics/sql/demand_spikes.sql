WITH hours AS (
  SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS total_ride
  FROM history
  WHERE pickup_time IS NOT NULL
  GROUP BY ALL
),
echoes AS (
  SELECT hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start, total_ride AS earlier_rides
  FROM hours
)
SELECT hour_start, total_ride, coalesce(sum(earlier_rides), 0) / 4 AS usual_rides,
       total_ride >= 5 + 3 * usual_rides AS is_spike
FROM hours LEFT JOIN echoes USING (hour_start)
GROUP BY hour_start, total_ride

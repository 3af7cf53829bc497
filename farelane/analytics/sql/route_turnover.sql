WITH active AS (
  SELECT DISTINCT date_trunc('month', pickup_time) AS month,
         [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude] AS route
  FROM history
  WHERE pickup_time IS NOT NULL
),
classed AS (
  SELECT month,
         NOT EXISTS (FROM active b WHERE b.route = a.route AND b.month < a.month) AS is_new,
         EXISTS (FROM active b WHERE b.route = a.route AND b.month + INTERVAL 1 MONTH = a.month)
           AS continues
  FROM active a
)
SELECT strftime(month, '%Y-%m') AS pickup_month, count(*) AS active_routes,
       count(*) FILTER (is_new) AS new_routes, count(*) FILTER (continues) AS continuing_routes,
       count(*) FILTER (NOT is_new AND NOT continues) AS returning_routes
FROM classed
GROUP BY month

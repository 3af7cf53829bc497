WITH fares AS (
  SELECT date_trunc('month', pickup_time) AS month, fare
  FROM history
  WHERE pickup_time IS NOT NULL AND fare IS NOT NULL
),
paired AS (
  SELECT month, fare, 1 AS own FROM fares
  UNION ALL
  SELECT month + INTERVAL 1 MONTH, fare, 0 FROM fares
),
shares AS (
  SELECT month, own, sum(own) OVER so_far / sum(own) OVER whole AS own_share,
         sum(1 - own) OVER so_far / sum(1 - own) OVER whole AS previous_share
  FROM paired
  WINDOW whole AS (PARTITION BY month), so_far AS (PARTITION BY month ORDER BY fare)
)
SELECT strftime(month, '%Y-%m') AS pickup_month, sum(own)::BIGINT AS fare_count,
       sum(1 - own)::BIGINT AS previous_fare_count, max(abs(own_share - previous_share)) AS drift
FROM shares
GROUP BY month
HAVING fare_count > 0 AND previous_fare_count > 0

WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY pickup_year, pickup_year_month, key) AS copies FROM history
)
SELECT pickup_year, pickup_year_month, count(*) AS row_count,
       count(*) FILTER (copies > 1) AS unexpected_count, unexpected_count = 0 AS published,
       CASE WHEN published THEN sum(fare)::DOUBLE END AS total_fare_amount
FROM counted
GROUP BY 1, 2

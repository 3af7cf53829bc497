WITH months AS (
  SELECT pickup_year, pickup_year_month, count(fare) AS n,
         list_sort(list(fare) FILTER (fare IS NOT NULL))::DOUBLE[] AS fares
  FROM history
  GROUP BY ALL
)
SELECT pickup_year, pickup_year_month, n AS fare_count, fares[1] AS min_fare,
       fares[(25 * n + 99) // 100] AS p25_fare, fares[(50 * n + 99) // 100] AS p50_fare,
       fares[(75 * n + 99) // 100] AS p75_fare, fares[(99 * n + 99) // 100] AS p99_fare,
       fares[n] AS max_fare
FROM months

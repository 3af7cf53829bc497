WITH reports AS (
  SELECT ['routes_by_hour', 'fares_by_hour', 'routes_by_month', 'fares_by_month']
           [grouping(pickup_hour, pickup_longitude) + 1] AS report,
         pickup_year, pickup_year_month, count(*) AS rides, sum(fare) AS takings
  FROM valued
  WHERE origin = 'file' AND (SELECT count(*) = count(DISTINCT key) FROM file_trips)
  GROUP BY pickup_year, pickup_year_month, CUBE (
    (pickup_date, pickup_hour),
    (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
  )
)
SELECT report, pickup_year, pickup_year_month, count(*) AS report_rows,
       sum(rides)::BIGINT AS total_ride, sum(takings)::DOUBLE AS total_fare_amount
FROM reports
GROUP BY ALL

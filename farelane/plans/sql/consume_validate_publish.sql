SELECT ['routes_by_hour', 'fares_by_hour', 'routes_by_month', 'fares_by_month']
         [grouping(pickup_hour, pickup_longitude) + 1] AS report,
       pickup_year, pickup_year_month, pickup_date, pickup_hour,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount
FROM incoming
WHERE (SELECT count(*) = count(DISTINCT key) FROM topic_trips)
GROUP BY pickup_year, pickup_year_month, CUBE (
  (pickup_date, pickup_hour),
  (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
)

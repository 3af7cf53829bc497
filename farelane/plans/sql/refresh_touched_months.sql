SELECT pickup_year, pickup_year_month,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount,
       (pickup_year, pickup_year_month)
         IN (SELECT (pickup_year, pickup_year_month) FROM new_trips) AS refreshed
FROM valued
WHERE origin IN ('stored', 'new')
GROUP BY 1, 2, 3, 4, 5, 6

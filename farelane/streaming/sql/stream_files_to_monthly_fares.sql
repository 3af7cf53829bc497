SELECT pickup_year, pickup_year_month,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount
FROM valued
WHERE origin = 'file'
GROUP BY ALL

SELECT pickup_year, pickup_year_month, pickup_date, pickup_hour,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount
FROM history
GROUP BY ALL

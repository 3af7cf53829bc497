SELECT ['hour', 'date', 'month', 'year', 'all']
         [bit_count(grouping(pickup_year, pickup_year_month, pickup_date, pickup_hour)) + 1]
         AS grain,
       pickup_year, pickup_year_month, pickup_date, pickup_hour,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount
FROM history
GROUP BY ROLLUP (pickup_year, pickup_year_month, pickup_date, pickup_hour)

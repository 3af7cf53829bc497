SELECT row_number() OVER (
         ORDER BY count(*) DESC,
                  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
       ) AS sort_position,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount, count(*) / sum(count(*)) OVER () AS ride_share,
       count(DISTINCT pickup_year_month) AS active_months
FROM history
GROUP BY pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
QUALIFY sort_position <= 100

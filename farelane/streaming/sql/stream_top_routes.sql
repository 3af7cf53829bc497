SELECT pickup_year, pickup_year_month,
       row_number() OVER (
         PARTITION BY pickup_year, pickup_year_month
         ORDER BY count(*) DESC,
                  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
       ) AS sort_position,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       count(*) AS total_ride
FROM topic_trips
GROUP BY 1, 2, 4, 5, 6, 7
QUALIFY sort_position <= 10

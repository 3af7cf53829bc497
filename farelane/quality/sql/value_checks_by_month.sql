WITH flagged AS (
  SELECT *, passenger_count NOT IN ('1', '2', '3', '4', '5', '6') AS odd_passengers FROM history
)
SELECT pickup_year, pickup_year_month, count(*) AS row_count,
       count(*) FILTER (fare IS NULL) AS no_fare,
       count(*) FILTER (fare <= 0) AS nonpositive_fare,
       count(*) FILTER (pickup_time IS NULL) AS bad_time,
       count(*) FILTER (NOT pickup_usable) AS bad_pickup,
       count(*) FILTER (NOT dropoff_usable) AS bad_dropoff,
       count(*) FILTER (odd_passengers) AS bad_passengers,
       count(*) FILTER (fare IS NULL OR fare <= 0 OR pickup_time IS NULL OR NOT pickup_usable
                        OR NOT dropoff_usable OR odd_passengers) AS faulty_rows
FROM flagged
GROUP BY ALL

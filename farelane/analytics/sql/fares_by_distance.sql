WITH rides AS (
  SELECT pickup_year, fare, 2 * 6371 * asin(sqrt(
    sin(radians(lat2 - lat1) / 2) ** 2
    + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2)) AS km
  FROM history
  WHERE fare IS NOT NULL AND pickup_usable AND dropoff_usable
)
SELECT pickup_year, floor(km)::INTEGER AS distance_band, count(*) AS total_ride,
       avg(fare) AS average_fare_amount, avg(km) AS average_distance_km,
       sum(fare)::DOUBLE / nullif(sum(km), 0) AS fare_per_km
FROM rides
GROUP BY ALL

WITH converted AS (
  SELECT key, fare AS fare_amount, pickup_time AS pickup_datetime,
         degrees[1] AS pickup_longitude, degrees[2] AS pickup_latitude,
         degrees[3] AS dropoff_longitude, degrees[4] AS dropoff_latitude,
         CASE WHEN regexp_full_match(passenger_count, '\d{1,9}')
              THEN passenger_count::INTEGER END AS passenger_count
  FROM (
    SELECT *, list_transform(numbers[2:], lambda text: CASE
      WHEN abs(try_cast(text AS DOUBLE)) < 1e14 THEN text::DOUBLE END) AS degrees
    FROM history
  )
)
SELECT *, concat_ws(',',
  CASE WHEN fare_amount IS NULL THEN 'fare_amount' END,
  CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
  CASE WHEN pickup_longitude IS NULL THEN 'pickup_longitude' END,
  CASE WHEN pickup_latitude IS NULL THEN 'pickup_latitude' END,
  CASE WHEN dropoff_longitude IS NULL THEN 'dropoff_longitude' END,
  CASE WHEN dropoff_latitude IS NULL THEN 'dropoff_latitude' END,
  CASE WHEN passenger_count IS NULL THEN 'passenger_count' END) AS bad_fields
FROM converted

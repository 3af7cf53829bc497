SELECT key, count(*) AS row_count, count(DISTINCT pickup_year_month) AS month_count,
       concat_ws(',',
         CASE WHEN count(DISTINCT fare_amount) > 1 THEN 'fare_amount' END,
         CASE WHEN count(DISTINCT pickup_datetime) > 1 THEN 'pickup_datetime' END,
         CASE WHEN count(DISTINCT pickup_longitude) > 1 THEN 'pickup_longitude' END,
         CASE WHEN count(DISTINCT pickup_latitude) > 1 THEN 'pickup_latitude' END,
         CASE WHEN count(DISTINCT dropoff_longitude) > 1 THEN 'dropoff_longitude' END,
         CASE WHEN count(DISTINCT dropoff_latitude) > 1 THEN 'dropoff_latitude' END,
         CASE WHEN count(DISTINCT passenger_count) > 1 THEN 'passenger_count' END
       ) AS differing_fields
FROM stored_trips
GROUP BY key
HAVING count(*) > 1

SELECT d.key, d.fare_amount, d.pickup_datetime, d.pickup_longitude, d.pickup_latitude,
       d.dropoff_longitude, d.dropoff_latitude, d.passenger_count,
       CASE WHEN count(s.key) = 0 THEN 'new'
            WHEN bool_or(d.fare_amount = s.fare_amount
                     AND d.pickup_datetime = s.pickup_datetime
                     AND d.pickup_longitude = s.pickup_longitude
                     AND d.pickup_latitude = s.pickup_latitude
                     AND d.dropoff_longitude = s.dropoff_longitude
                     AND d.dropoff_latitude = s.dropoff_latitude
                     AND d.passenger_count = s.passenger_count) THEN 'replayed'
            ELSE 'changed' END AS status,
       count(s.key) AS stored_versions,
       CASE WHEN status = 'changed' THEN concat_ws(',',
         if(bool_or(d.fare_amount = s.fare_amount), NULL, 'fare_amount'),
         if(bool_or(d.pickup_datetime = s.pickup_datetime), NULL, 'pickup_datetime'),
         if(bool_or(d.pickup_longitude = s.pickup_longitude), NULL, 'pickup_longitude'),
         if(bool_or(d.pickup_latitude = s.pickup_latitude), NULL, 'pickup_latitude'),
         if(bool_or(d.dropoff_longitude = s.dropoff_longitude), NULL, 'dropoff_longitude'),
         if(bool_or(d.dropoff_latitude = s.dropoff_latitude), NULL, 'dropoff_latitude'),
         if(bool_or(d.passenger_count = s.passenger_count), NULL, 'passenger_count')
       ) END AS changed_fields
FROM delivered_trips d LEFT JOIN stored_trips s ON d.key = s.key
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8

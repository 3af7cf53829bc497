WITH sent AS (
  SELECT topic, epoch_us(msg_time) AS micros, trip.key, trip.fare_amount, regexp_extract(
    trip.fare_amount, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
  ) AS number,
  CASE WHEN abs(try_cast(number AS DECIMAL(38, 20))) < 100000000000000
       THEN try_cast(number AS DECIMAL(19, 4)) END AS fare
  FROM parsed_messages
  WHERE fault IS NULL
)
SELECT DISTINCT key, old.fare_amount AS old_fare_amount, new.fare_amount AS new_fare_amount,
       (new.fare::DECIMAL(20, 4) - old.fare)::DOUBLE AS fare_change
FROM sent old JOIN sent new USING (key)
WHERE old.topic = 'transactions' AND new.topic = 'corrections'
  AND new.micros - old.micros BETWEEN 0 AND epoch_us(INTERVAL 7 DAYS)

WITH messages AS (
  SELECT DISTINCT partition_id, msg_offset, fault, trip.fare_amount,
         make_timestamp(epoch_us(msg_time))::DATE AS arrival_date
  FROM parsed_messages
  WHERE topic = 'transactions'
)
SELECT arrival_date, count(*) AS message_count,
       count(*) FILTER (fault = 'undecodable') AS undecodable_count,
       count(*) FILTER (fault <> 'undecodable') AS incomplete_count,
       count(*) FILTER (fault IS NULL) AS complete_count,
       count(*) FILTER (fault IS NULL AND fare IS NULL) AS no_fare_count,
       count(fault) > 0.05 * count(*) AS alert
FROM messages LEFT JOIN (SELECT DISTINCT fare_amount, fare FROM incoming) USING (fare_amount)
GROUP BY arrival_date

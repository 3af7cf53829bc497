SELECT trip.*, topic AS source_topic
FROM parsed_messages
WHERE topic IN ('transactions', 'corrections') AND fault IS NULL
QUALIFY row_number() OVER (
  PARTITION BY trip.key
  ORDER BY topic = 'corrections' DESC, msg_time DESC, partition_id DESC, msg_offset DESC
) = 1

SELECT DISTINCT topic, partition_id, msg_offset, line
FROM decoded_messages
WHERE topic IN ('transactions', 'corrections')

WITH messages AS (
  SELECT topic, partition_id, msg_offset, count(*) AS copies,
         msg_offset - lag(msg_offset) OVER in_order AS step,
         msg_time < lag(msg_time) OVER in_order AS reversed
  FROM trip_messages
  GROUP BY topic, partition_id, msg_offset, msg_time
  WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id, count(*) AS message_count, sum(copies - 1)::BIGINT AS extra_copies,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (reversed) AS time_reversals
FROM messages
GROUP BY ALL

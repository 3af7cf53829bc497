SELECT topic, partition_id, msg_offset, msg_time FROM trip_messages WHERE topic = 'transactions'

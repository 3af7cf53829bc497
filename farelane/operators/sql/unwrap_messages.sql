SELECT topic, partition_id, msg_offset, line FROM decoded_messages

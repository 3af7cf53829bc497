SELECT DISTINCT partition_id, msg_offset, if(value IS NULL, 'no_payload', fault) AS reason, line
FROM parsed_messages
WHERE topic = 'transactions' AND fault IS NOT NULL

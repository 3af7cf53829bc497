SELECT payload AS value FROM decoded_messages

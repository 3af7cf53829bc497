SELECT trip.* FROM parsed_messages WHERE topic = 'transactions'

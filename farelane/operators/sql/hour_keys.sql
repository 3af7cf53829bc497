SELECT file_id, line_no, trip.pickup_datetime, trip.hour, trip.pickup_hour FROM parsed_lines

SELECT file_id, line_no,
       trip.* EXCLUDE (pickup_year, pickup_year_month, pickup_date, hour, pickup_hour)
FROM parsed_lines

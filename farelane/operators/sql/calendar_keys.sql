SELECT file_id, line_no, trip.pickup_datetime,
       trip.pickup_year, trip.pickup_year_month, trip.pickup_date
FROM parsed_lines

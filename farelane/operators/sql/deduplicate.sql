SELECT DISTINCT * FROM staged_trips

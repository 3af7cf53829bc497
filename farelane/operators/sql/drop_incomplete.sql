FROM staged_trips WHERE COLUMNS(*) IS NOT NULL

FROM file_trips

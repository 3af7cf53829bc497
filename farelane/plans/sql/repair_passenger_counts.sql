SELECT DISTINCT * REPLACE (regexp_replace(passenger_count, '^(\d*)n$', '\1') AS passenger_count)
FROM stored_trips

SELECT *, false AS is_new FROM stored_trips
UNION ALL
SELECT *, true FROM new_trips

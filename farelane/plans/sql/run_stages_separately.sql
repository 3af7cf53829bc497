WITH trips AS (FROM file_trips UNION FROM topic_trips),
facts AS (
  SELECT (SELECT count(*) FROM file_trips) AS loaded, count(*) AS total,
         count(*) = count(DISTINCT key) AS is_valid,
         count(DISTINCT month) + count(DISTINCT (month, dated_hour)) AS fare_rows,
         count(DISTINCT (month, route)) + count(DISTINCT (month, dated_hour, route)) AS route_rows
  FROM (
    SELECT key, (pickup_year, pickup_year_month) AS month, (pickup_date, pickup_hour) AS dated_hour,
           (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS route
    FROM trips
  )
)
SELECT stage_no::INTEGER AS stage_no,
       ['backfill', 'backfill', 'ingest', 'validate', 'fare_reports', 'route_reports'][stage_no]
         AS stage,
       CASE WHEN is_valid OR stage_no < 4 THEN 'done'
            WHEN stage_no = 4 THEN 'failed'
            ELSE 'skipped' END AS status,
       [0, loaded, loaded, total, total, total][stage_no] AS rows_found,
       CASE WHEN status = 'done'
            THEN [loaded, loaded, total - loaded, 0, fare_rows, route_rows][stage_no]
            ELSE 0 END AS rows_written
FROM (SELECT *, unnest(range(1, 7)) AS stage_no FROM facts)

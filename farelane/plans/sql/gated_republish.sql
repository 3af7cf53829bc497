WITH runs AS (
  SELECT *, CASE origin WHEN 'file' THEN 1 ELSE 2 END AS source_run
  FROM valued
  WHERE origin IN ('file', 'stored')
),
passing AS (SELECT source_run FROM runs GROUP BY ALL HAVING count(*) = count(DISTINCT key))
SELECT pickup_year, pickup_year_month,
       count(*) AS total_ride, avg(fare) AS average_fare_amount,
       sum(fare)::DOUBLE AS total_fare_amount, source_run
FROM runs
-- An empty stored table passes too, and leaves empty reports.
WHERE source_run = (SELECT max(source_run) FROM passing) AND EXISTS (FROM stored_trips)
GROUP BY ALL

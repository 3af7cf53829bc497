WITH RECURSIVE entries AS MATERIALIZED (
  SELECT key, epoch(pickup_time) AS second, fare, passenger_count,
         [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude] AS route
  FROM history
  WHERE key <> '' AND pickup_usable
),
links AS MATERIALIZED (
  SELECT DISTINCT a.key, b.key AS other
  FROM entries a JOIN entries b USING (route, passenger_count, fare)
  WHERE a.key <> b.key AND abs(a.second - b.second) <= 60
),
reached (key, other) AS (
  FROM links
  UNION
  SELECT reached.key, links.other FROM reached JOIN links ON links.key = reached.other
)
SELECT key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY key

WITH RECURSIVE busy AS MATERIALIZED (
  SELECT floor(lon1 * 500)::INTEGER AS x, floor(lat1 * 500)::INTEGER AS y, count(*) AS rides
  FROM history
  WHERE pickup_usable
  GROUP BY x, y
  QUALIFY count(*) >= 2 AND count(*) * 5000 >= sum(count(*)) OVER ()
),
touching AS MATERIALIZED (
  SELECT a.x, a.y, b.x AS next_x, b.y AS next_y
  FROM busy a JOIN busy b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
),
-- Spreads the position of each square that has no smaller neighbour.
reached (x, y, corner) AS (
  SELECT x, y, [x, y] FROM touching GROUP BY x, y HAVING min([next_x, next_y]) = [x, y]
  UNION
  SELECT next_x, next_y, corner FROM reached JOIN touching USING (x, y)
),
members AS (SELECT x, y, rides, min(corner) AS corner FROM reached NATURAL JOIN busy GROUP BY ALL)
SELECT x AS square_x, y AS square_y, rides AS total_ride,
       corner[1] AS hotspot_x, corner[2] AS hotspot_y,
       count(*) OVER (PARTITION BY corner) AS hotspot_squares,
       (sum(rides) OVER (PARTITION BY corner))::BIGINT AS hotspot_rides
FROM members

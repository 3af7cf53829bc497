WITH names AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM staged_trips)
  ON COLUMNS(*) INTO NAME column_name VALUE filled
),
frequencies AS (
  SELECT column_name, value, count(*) AS n, try_cast(regexp_extract(
    value, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
  ) AS DOUBLE) AS number
  FROM (UNPIVOT staged_trips ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY column_name, value
)
SELECT column_name, (SELECT count(*) FROM staged_trips) AS row_count,
       (SELECT count(*) FROM staged_trips) - filled AS null_count,
       sum(if(value = '', n, 0))::BIGINT AS empty_count,
       sum(if(abs(number) < 1e14, n, 0))::BIGINT AS numeric_count,
       count(value) AS distinct_count, max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, filled

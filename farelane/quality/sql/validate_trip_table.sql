WITH expected AS (
  SELECT ['key', 'fare_amount', 'pickup_datetime', 'pickup_longitude', 'pickup_latitude',
          'dropoff_longitude', 'dropoff_latitude', 'passenger_count', 'pickup_year',
          'pickup_year_month', 'pickup_date', 'hour', 'pickup_hour'] AS names
),
nulls AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM stored_trips)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
checks (check_index, expectation_type, column_name, element_count, unexpected_count) AS (
  SELECT 0, 'expect_table_columns_to_match_set', NULL, count(*),
         13 + count(*) - 2 * count(*) FILTER (list_contains((FROM expected), column_name))
  FROM nulls
  UNION ALL
  SELECT list_position((FROM expected), column_name), 'expect_column_values_to_not_be_null',
         column_name, (SELECT count(*) FROM stored_trips), null_count
  FROM nulls
  UNION ALL
  SELECT 14, 'expect_column_values_to_be_unique', 'key', count(*), count(*) FILTER (copies > 1)
  FROM (SELECT count(key) OVER (PARTITION BY key) AS copies FROM stored_trips)
)
SELECT check_index::BIGINT AS check_index, expectation_type, column_name,
       unexpected_count = 0 AS success, element_count, unexpected_count,
       bool_and(unexpected_count = 0) OVER () AS suite_success
FROM checks

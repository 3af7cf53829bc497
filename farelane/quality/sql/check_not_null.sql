WITH expected AS (
  SELECT ['key', 'fare_amount', 'pickup_datetime', 'pickup_longitude', 'pickup_latitude',
          'dropoff_longitude', 'dropoff_latitude', 'passenger_count', 'pickup_year',
          'pickup_year_month', 'pickup_date', 'hour', 'pickup_hour'] AS names
),
nulls AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM staged_trips)
  ON COLUMNS(*) INTO NAME column_name VALUE unexpected_count
)
SELECT list_position((FROM expected), column_name)::BIGINT - 1 AS check_index,
       'expect_column_values_to_not_be_null' AS expectation_type, column_name,
       unexpected_count = 0 AS success, (SELECT count(*) FROM staged_trips) AS element_count,
       unexpected_count, NULL::VARCHAR AS error
FROM nulls

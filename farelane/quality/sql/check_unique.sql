SELECT 0::BIGINT AS check_index, 'expect_column_values_to_be_unique' AS expectation_type,
       'key' AS column_name, count(*) FILTER (copies > 1) = 0 AS success, count(*) AS element_count,
       count(*) FILTER (copies > 1) AS unexpected_count, NULL::VARCHAR AS error
FROM (SELECT count(key) OVER (PARTITION BY key) AS copies FROM staged_trips)

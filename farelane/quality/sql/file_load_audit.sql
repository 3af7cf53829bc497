WITH numbered AS (
  SELECT file_id, fault, row_number() OVER (PARTITION BY trip ORDER BY file_id, line_no) AS copy
  FROM parsed_lines
)
SELECT file_id, count(*) AS line_count,
       count(*) FILTER (fault = 'header') AS header_lines,
       count(*) FILTER (fault = 'too_few_fields') AS short_lines,
       count(*) FILTER (fault = 'no_hour') AS no_hour_lines,
       count(*) FILTER (fault IS NULL AND copy > 1) AS repeated_lines,
       count(*) FILTER (fault IS NULL AND copy = 1) AS kept_lines
FROM numbered
GROUP BY file_id

WITH RECURSIVE
-- Every archived message with its decoded line, which is null if there is none.
decoded_messages AS NOT MATERIALIZED (
  SELECT topic, partition_id, msg_offset, msg_time, value,
         try(decode(value)) AS payload,
         CASE WHEN try(json_type(payload)) = 'VARCHAR' THEN payload ->> '$' END AS inner_text,
         CASE WHEN try(json_type(inner_text)) = 'VARCHAR'
              THEN regexp_replace(inner_text ->> '$', '\r?\n$', '') END AS line
  FROM trip_messages
),

-- The lines of files and of messages, with their thirteen columns as the struct `trip`.
all_lines AS NOT MATERIALIZED (
  SELECT 'file' AS origin, * FROM trip_lines
  UNION ALL BY NAME
  SELECT 'message' AS origin, * FROM decoded_messages
),
parsed AS NOT MATERIALIZED (
  SELECT *, string_split(line, ',') AS fields,
         {'key': fields[1], 'fare_amount': fields[2], 'pickup_datetime': fields[3],
          'pickup_longitude': fields[4], 'pickup_latitude': fields[5],
          'dropoff_longitude': fields[6], 'dropoff_latitude': fields[7],
          'passenger_count': fields[8],
          'pickup_year': left(fields[3], 4), 'pickup_year_month': left(fields[3], 7),
          'pickup_date': left(fields[3], 10), 'hour': string_split(fields[3], ':')[1],
          'pickup_hour': string_split(string_split(fields[3], ':')[1], ' ')[2]} AS trip,
         CASE WHEN line IS NULL THEN 'undecodable'
              WHEN line = 'key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,'
                       || 'dropoff_longitude,dropoff_latitude,passenger_count' THEN 'header'
              WHEN len(fields) < 8 THEN 'too_few_fields'
              WHEN trip['pickup_hour'] IS NULL THEN 'no_hour' END AS fault
  FROM all_lines
),
parsed_lines AS NOT MATERIALIZED (FROM parsed WHERE origin = 'file'),
parsed_messages AS NOT MATERIALIZED (FROM parsed WHERE origin = 'message'),

-- The distinct complete rows of each input.
file_trips AS (SELECT DISTINCT trip.* FROM parsed_lines WHERE fault IS NULL),
topic_trips AS (
  SELECT DISTINCT trip.* FROM parsed_messages WHERE fault IS NULL AND topic = 'transactions'
),
delivered_trips AS (SELECT DISTINCT * FROM staged_trips WHERE COLUMNS(*) IS NOT NULL),
new_trips AS (FROM delivered_trips EXCEPT FROM stored_trips),

-- The same trips with their fare, pickup time, exact coordinates and kilometre cells.
all_trips AS NOT MATERIALIZED (
  SELECT 'stored' AS origin, * FROM stored_trips
  UNION ALL SELECT 'file', * FROM file_trips
  UNION ALL SELECT 'topic', * FROM topic_trips
  UNION ALL SELECT 'new', * FROM new_trips
),
numeric_texts AS NOT MATERIALIZED (
  SELECT *, list_transform(
    [fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude],
    lambda field: regexp_extract(
      field, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1)) AS numbers
  FROM all_trips
),
valued AS NOT MATERIALIZED (
  SELECT *,
         CASE WHEN abs(try_cast(numbers[1] AS DECIMAL(38, 20))) < 100000000000000
              THEN try_cast(numbers[1] AS DECIMAL(19, 4)) END AS fare,
         CASE WHEN regexp_matches(pickup_datetime, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               AND NOT starts_with(pickup_datetime, '0000')
              THEN try(strptime(left(pickup_datetime, 19), '%Y-%m-%d %H:%M:%S')) END AS pickup_time,
         try_cast(numbers[2] AS DECIMAL(32, 28)) AS lon1,
         try_cast(numbers[3] AS DECIMAL(32, 28)) AS lat1,
         try_cast(numbers[4] AS DECIMAL(32, 28)) AS lon2,
         try_cast(numbers[5] AS DECIMAL(32, 28)) AS lat2,
         coalesce(lon1 BETWEEN -75 AND -72 AND lat1 BETWEEN 40 AND 42, false) AS pickup_usable,
         coalesce(lon2 BETWEEN -75 AND -72 AND lat2 BETWEEN 40 AND 42, false) AS dropoff_usable,
         floor(lon1 * 100)::INTEGER AS pickup_x, floor(lat1 * 100)::INTEGER AS pickup_y,
         floor(lon2 * 100)::INTEGER AS dropoff_x, floor(lat2 * 100)::INTEGER AS dropoff_y
  FROM numeric_texts
),
history AS NOT MATERIALIZED (FROM valued WHERE origin = 'stored'),
incoming AS NOT MATERIALIZED (FROM valued WHERE origin = 'topic')

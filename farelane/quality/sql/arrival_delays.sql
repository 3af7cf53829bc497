WITH first_sent AS (
  SELECT trip.*, make_timestamp(epoch_us(min(msg_time))) AS arrival
  FROM parsed_messages
  WHERE topic = 'transactions' AND fault IS NULL
  GROUP BY ALL
),
months AS (
  SELECT strftime(arrival, '%Y-%m') AS arrival_month, count(*) AS n,
         list_sort(list(date_diff('second', pickup_time, date_trunc('second', arrival)))) AS delays
  FROM first_sent NATURAL JOIN incoming
  WHERE pickup_time IS NOT NULL
  GROUP BY ALL
)
SELECT arrival_month, n AS trip_count,
       len(list_filter(delays, lambda delay: delay < 0)) AS early_trips,
       len(list_filter(delays, lambda delay: delay >= 86400)) AS late_trips,
       delays[(50 * n + 99) // 100] AS p50_seconds, delays[(95 * n + 99) // 100] AS p95_seconds,
       delays[(99 * n + 99) // 100] AS p99_seconds, delays[n] AS max_seconds
FROM months

WITH months AS (
  SELECT date_trunc('month', pickup_time) AS month, count(*) AS rides, sum(fare)::DOUBLE AS takings
  FROM history
  WHERE pickup_time IS NOT NULL
  GROUP BY ALL
)
SELECT strftime(this.month, '%Y-%m') AS pickup_month,
       this.rides AS total_ride, this.takings AS total_fare_amount,
       this.rides / last_month.rides AS rides_vs_last_month,
       this.takings / nullif(last_month.takings, 0) AS fares_vs_last_month,
       this.rides / last_year.rides AS rides_vs_last_year,
       this.takings / nullif(last_year.takings, 0) AS fares_vs_last_year
FROM months this
LEFT JOIN months last_month ON last_month.month + INTERVAL 1 MONTH = this.month
LEFT JOIN months last_year ON last_year.month + INTERVAL 1 YEAR = this.month

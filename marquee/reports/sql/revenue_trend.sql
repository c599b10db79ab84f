SELECT revenue_date, sum(revenue) AS daily_revenue,
    avg(revenue_per_theater) AS avg_revenue_per_theater
FROM ${daily_fact}
WHERE date_key IS NOT NULL AND distributor_key IS NOT NULL
GROUP BY ALL

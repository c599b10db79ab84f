SELECT calendar.*, count(id) AS release_count, coalesce(sum(revenue), 0) AS revenue
FROM ${dim_dates} calendar
LEFT JOIN ${stage_revenue} ON revenue_date = calendar.date
GROUP BY ALL

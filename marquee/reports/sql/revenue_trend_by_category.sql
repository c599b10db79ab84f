SELECT period_days, distributor_category, revenue_date, sum(revenue) AS daily_revenue,
    avg(revenue_per_theater) AS avg_revenue_per_theater
FROM ${daily_fact}
JOIN ${dim_distributors} USING (distributor_key)
JOIN (SELECT unnest([30, 90, 365]) AS period_days, latest_date FROM ${date_bounds})
    ON revenue_date >= latest_date - period_days
WHERE date_key IS NOT NULL
GROUP BY ALL

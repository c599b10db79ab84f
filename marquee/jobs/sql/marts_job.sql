WITH stored AS (
    SELECT 'dim_dates' AS table_name, 'all' AS partition_value, date_key AS row_key,
        NULL::DECIMAL(38, 2) AS revenue
    FROM ${dim_dates}
    UNION ALL
    SELECT 'dim_distributors', 'all', distributor_key, total_revenue FROM ${dim_distributors}
    UNION ALL
    SELECT 'dim_movies', 'all', movie_key, NULL FROM ${dim_movies}
    UNION ALL
    SELECT 'daily_fact', strftime(revenue_date, '%Y-%m'), revenue_key, revenue FROM ${daily_fact}
    UNION ALL
    SELECT 'weekly_fact', year::VARCHAR, weekly_revenue_key, weekly_revenue FROM ${weekly_fact}
)
SELECT table_name, partition_value, count(*) AS row_count, count(DISTINCT row_key) AS key_count,
    sum(revenue) AS revenue
FROM stored
GROUP BY ALL

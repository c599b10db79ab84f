WITH daily AS ${daily_fact}, weekly AS ${weekly_fact}
SELECT 'daily_fact' AS table_name, revenue_key AS row_key, movie_key, 'revenue' AS column_name,
    'positive_value' AS check_name, revenue::DECIMAL(38, 2) AS bad_value
FROM daily WHERE revenue <= 0
UNION ALL
SELECT 'daily_fact', revenue_key, movie_key, 'theaters', 'positive_value', theaters
FROM daily WHERE theaters <= 0
UNION ALL
SELECT 'daily_fact', revenue_key, movie_key, 'revenue_key', 'unique', NULL
FROM daily QUALIFY count(*) OVER (PARTITION BY revenue_key) > 1
UNION ALL
SELECT 'weekly_fact', weekly_revenue_key, movie_key, 'weekly_revenue', 'positive_value',
    weekly_revenue
FROM weekly WHERE weekly_revenue <= 0
UNION ALL
SELECT 'weekly_fact', weekly_revenue_key, movie_key, 'cumulative_revenue', 'positive_value',
    cumulative_revenue
FROM weekly WHERE cumulative_revenue <= 0

WITH periods AS (
    SELECT unnest(['last_week', 'last_month', 'last_year']) AS period,
        unnest([
            latest_date - 7,
            date_trunc('month', latest_date)::DATE,
            (latest_date - INTERVAL 1 YEAR)::DATE
        ]) AS start_date,
        latest_date AS end_date
    FROM ${date_bounds}
)
SELECT period,
    (row_number() OVER (PARTITION BY period ORDER BY sum(revenue) DESC NULLS LAST, title))::INTEGER
        AS position,
    start_date, end_date, title, sum(revenue) AS total_revenue
FROM ${movie_revenue_rows}
JOIN periods ON revenue_date BETWEEN start_date AND end_date
WHERE date_key IS NOT NULL
GROUP BY period, start_date, end_date, title
QUALIFY position <= 20

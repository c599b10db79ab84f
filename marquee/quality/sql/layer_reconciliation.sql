WITH raw_years AS (
    SELECT year(revenue_date)::INTEGER AS year, count(*) AS raw_rows,
        count(*) FILTER (id IS NULL OR revenue_date IS NULL) AS keyless_rows
    FROM raw_revenues GROUP BY 1
), staged_years AS (
    SELECT year(revenue_date) AS year, count(*) AS staged_rows, sum(revenue) AS staged_revenue
    FROM ${stage_revenue} GROUP BY 1
), daily_years AS (
    SELECT year(revenue_date) AS year, count(*) AS daily_rows, sum(revenue) AS daily_revenue,
        sum(revenue) FILTER (movie_key IS NULL OR date_key IS NULL) AS unmatched_revenue
    FROM ${daily_fact} GROUP BY 1
), weekly_years AS (
    SELECT year, sum(weekly_revenue) AS weekly_revenue FROM ${weekly_fact} GROUP BY 1
)
SELECT raw_years.year, coalesce(COLUMNS('_rows$|_revenue$'), 0)
FROM raw_years
LEFT JOIN staged_years USING (year)
LEFT JOIN daily_years USING (year)
LEFT JOIN weekly_years USING (year)

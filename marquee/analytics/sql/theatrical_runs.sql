WITH steps AS (
    SELECT *,
        revenue_date - lag(revenue_date) OVER (PARTITION BY clean_title ORDER BY revenue_date)
            AS step
    FROM ${stage_revenue}
    WHERE clean_title <> ''
), numbered AS (
    SELECT *, 1 + count(*) FILTER (step > 14) OVER (PARTITION BY clean_title ORDER BY revenue_date)
        AS run
    FROM steps
)
SELECT clean_title, run::INTEGER AS run_number, min(revenue_date) AS start_date,
    max(revenue_date) AS end_date, count(DISTINCT revenue_date) AS days_reported,
    end_date - start_date + 1 - days_reported AS days_missing, count(DISTINCT id) AS release_count,
    sum(revenue) AS revenue
FROM numbered
GROUP BY clean_title, run

WITH progress AS (
    SELECT *, (revenue_date - first_date)::INTEGER AS age,
        sum(revenue) OVER (PARTITION BY id ORDER BY revenue_date) AS so_far,
        sum(revenue) OVER (PARTITION BY id) AS whole
    FROM ${run_days}
)
SELECT id, first_date, sum(revenue) FILTER (age < 7) AS opening_revenue,
    sum(revenue) AS total_revenue, total_revenue::DOUBLE / opening_revenue::DOUBLE AS multiple,
    first(revenue_date ORDER BY revenue DESC, revenue_date) AS peak_date,
    min(age) FILTER (2 * so_far >= whole) AS days_to_half,
    min(age) FILTER (10 * so_far >= 9 * whole) AS days_to_90
FROM progress
GROUP BY id, first_date

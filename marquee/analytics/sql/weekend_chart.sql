WITH weekends AS (
    SELECT revenue_date - (isodow(revenue_date) - 5)::INTEGER AS weekend_start, id,
        sum(revenue) AS weekend_revenue, max(theaters) AS theaters
    FROM ${stage_revenue}
    WHERE revenue > 0 AND isodow(revenue_date) >= 5
    GROUP BY ALL
)
SELECT w.*,
    rank() OVER (PARTITION BY w.weekend_start ORDER BY w.weekend_revenue DESC) AS chart_rank,
    (row_number() OVER (PARTITION BY w.id ORDER BY w.weekend_start))::INTEGER AS weekend_number,
    w.weekend_revenue::DOUBLE / earlier.weekend_revenue::DOUBLE - 1 AS change
FROM weekends w
LEFT JOIN weekends earlier ON earlier.id = w.id AND earlier.weekend_start = w.weekend_start - 7

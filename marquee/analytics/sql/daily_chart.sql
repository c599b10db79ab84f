WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY revenue_date ORDER BY revenue DESC, id) AS place,
        revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY revenue_date))::DOUBLE AS share
    FROM ${stage_revenue}
    WHERE revenue > 0
)
SELECT today.revenue_date, today.place::INTEGER AS position, today.id, today.original_title,
    today.revenue, today.share, eve.place AS previous_position
FROM ranked today
LEFT JOIN ranked eve ON eve.id = today.id AND eve.revenue_date = today.revenue_date - 1
WHERE today.place <= 10

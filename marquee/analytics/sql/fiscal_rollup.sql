SELECT (3 - bit_count(grouping(fiscal_year, fiscal_quarter, category)))::INTEGER AS level,
    fiscal_year, fiscal_quarter, category AS distributor_category,
    coalesce(sum(takings), 0) AS revenue,
    coalesce(sum(takings) FILTER (is_weekend), 0) AS weekend_revenue,
    count(DISTINCT id) AS release_count
FROM (
    SELECT *, revenue AS takings, coalesce(distributor_category, 'Unknown') AS category
    FROM ${stage_revenue}
    JOIN ${dim_dates} calendar ON calendar.date = revenue_date
    LEFT JOIN ${dim_distributors} USING (distributor)
)
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, category)
HAVING count(*) > 0

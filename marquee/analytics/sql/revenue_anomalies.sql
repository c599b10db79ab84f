WITH earning AS (FROM ${stage_revenue} WHERE revenue > 0)
SELECT d.id, d.revenue_date, d.revenue, b.revenue AS week_before, a.revenue AS week_after,
    sqrt(b.revenue::DOUBLE * a.revenue::DOUBLE) AS expected_revenue,
    CASE
        WHEN d.revenue > 4 * greatest(b.revenue, a.revenue)::DECIMAL(38, 2) THEN 'spike'
        WHEN 4 * d.revenue::DECIMAL(38, 2) < least(b.revenue, a.revenue) THEN 'dip'
    END AS kind
FROM earning d
JOIN earning b ON b.id = d.id AND b.revenue_date = d.revenue_date - 7
JOIN earning a ON a.id = d.id AND a.revenue_date = d.revenue_date + 7
WHERE kind IS NOT NULL

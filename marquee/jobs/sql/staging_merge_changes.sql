WITH earlier AS (FROM raw_revenues WHERE ingestion_timestamp < DATE '2025-01-01'),
later AS (FROM raw_revenues WHERE ingestion_timestamp >= DATE '2025-01-01'),
t AS (WITH raw_revenues AS (FROM earlier) SELECT * FROM ${stage_revenue}),
b AS (WITH raw_revenues AS (FROM later) SELECT * FROM ${stage_revenue})
SELECT b.*,
    CASE
        WHEN t.id IS NULL THEN 'inserted'
        WHEN t.original_title IS DISTINCT FROM b.original_title
            OR t.revenue IS DISTINCT FROM b.revenue OR t.theaters IS DISTINCT FROM b.theaters
            OR t.distributor IS DISTINCT FROM b.distributor THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    t.revenue AS old_revenue, t.theaters AS old_theaters
FROM b
LEFT JOIN t ON t.id = b.id AND t.revenue_date = b.revenue_date

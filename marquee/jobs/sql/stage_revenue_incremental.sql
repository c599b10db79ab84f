WITH taken1 AS (FROM raw_revenues WHERE ingestion_timestamp < DATE '2024-01-01'),
run1 AS (WITH raw_revenues AS (FROM taken1) SELECT *, 1 AS run_number FROM ${stage_revenue}),
taken2 AS (
    FROM raw_revenues
    WHERE ingestion_timestamp < DATE '2025-01-01'
        AND coalesce(revenue_date > (SELECT max(revenue_date) FROM run1), true)
), run2 AS (
    WITH raw_revenues AS (FROM taken2)
    SELECT * FROM run1 UNION ALL SELECT *, 2 FROM ${stage_revenue}
), taken3 AS (
    FROM raw_revenues WHERE coalesce(revenue_date > (SELECT max(revenue_date) FROM run2), true)
)
SELECT * FROM (
    WITH raw_revenues AS (FROM taken3)
    SELECT * FROM run2 UNION ALL SELECT *, 3 FROM ${stage_revenue}
)

WITH reports AS (
    SELECT *, to_json([title, revenue, theaters, distributor]) AS version,
        count(DISTINCT version) OVER (PARTITION BY id, revenue_date, ingestion_timestamp) AS in_load
    FROM ${typed_raw_rows}
    WHERE id IS NOT NULL AND revenue_date IS NOT NULL
)
SELECT id, revenue_date, count(*) AS row_count, count(DISTINCT ingestion_timestamp) AS load_count,
    count(DISTINCT version) AS version_count,
    if(version_count = 1, 'copy', if(max(in_load) > 1, 'conflict', 'restated')) AS kind,
    max(revenue_value)::DECIMAL(38, 2) - min(revenue_value) AS revenue_spread
FROM reports
GROUP BY id, revenue_date
HAVING count(*) > 1

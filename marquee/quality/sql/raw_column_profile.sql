WITH cells AS (
    SELECT date_trunc('month', ingestion_timestamp)::DATE AS load_month,
        unnest(['id', 'title', 'revenue', 'theaters', 'distributor']) AS column_name,
        unnest([id, title, revenue, theaters, distributor]) AS cell,
        unnest([NULL, NULL, revenue_value IS NULL, theaters_value IS NULL, NULL]) AS is_lost
    FROM ${typed_raw_rows}
)
SELECT load_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    if(count(is_lost) > 0, count(cell) FILTER (is_lost), NULL) AS unreadable_count
FROM cells
GROUP BY load_month, column_name

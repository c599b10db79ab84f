WITH counts AS (
    SELECT source_table, coalesce(last_ingested_date::DATE, DATE '1900-01-01') AS mark,
        count(*) FILTER (revenue_date > coalesce(last_ingested_date::DATE, DATE '1900-01-01'))
            AS new_count
    FROM revenue_feed
    FULL JOIN ingestion_log USING (source_table)
    GROUP BY 1, 2
)
SELECT *, new_count > 0 AS should_run,
    if(new_count > 0, 'new_revenue_data_' || new_count, NULL) AS run_key,
    if(new_count > 0, least(new_count, 10000), NULL)::INTEGER AS row_limit
FROM counts

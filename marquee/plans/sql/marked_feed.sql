SELECT revenue_feed.*, coalesce(last_ingested_date::DATE, DATE '1900-01-01') AS mark
FROM revenue_feed
LEFT JOIN ingestion_log USING (source_table)

WITH entries AS (
    SELECT source_table, TIMESTAMP '2025-03-20 01:00:00' AS last_ingested_date,
        count(*)::INTEGER AS record_count
    FROM ${new_feed_rows}
    GROUP BY source_table
)
SELECT * FROM entries
UNION ALL
SELECT * FROM ingestion_log ANTI JOIN entries USING (source_table)

WITH earlier AS (FROM raw_revenues WHERE ingestion_timestamp < DATE '2025-03-01'),
refetched AS (SELECT * EXCLUDE (change) FROM ${document_upsert}),
old_fact AS (WITH raw_revenues AS (FROM earlier) SELECT * FROM ${weekly_fact}),
new_fact AS (WITH movie_documents AS (FROM refetched) SELECT * FROM ${weekly_fact})
SELECT *,
    if(weekly_revenue_key IN (SELECT weekly_revenue_key FROM old_fact), 'updated', 'inserted')
        AS change
FROM (FROM new_fact EXCEPT FROM old_fact)
UNION ALL
SELECT *, 'deleted' FROM old_fact ANTI JOIN new_fact USING (weekly_revenue_key)

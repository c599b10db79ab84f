WITH earlier AS (FROM raw_revenues WHERE ingestion_timestamp < DATE '2025-03-01'),
old_fact AS (WITH raw_revenues AS (FROM earlier) SELECT * FROM ${daily_fact}),
new_fact AS ${daily_fact}
SELECT n.*, if(o.revenue_key IS NULL, 'inserted', 'updated') AS change
FROM (FROM new_fact EXCEPT FROM old_fact) n
LEFT JOIN old_fact o
    ON o.revenue_key = n.revenue_key AND o.movie_key IS NOT DISTINCT FROM n.movie_key
UNION ALL
SELECT o.*, 'deleted'
FROM old_fact o
ANTI JOIN new_fact n
    ON o.revenue_key = n.revenue_key AND o.movie_key IS NOT DISTINCT FROM n.movie_key

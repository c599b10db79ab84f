SELECT * FROM raw_revenues
UNION ALL
SELECT id, revenue_date, title, revenue, theaters, distributor, TIMESTAMP '2025-03-20 01:00:00'
FROM ${new_feed_rows}

SELECT min(revenue_date) AS earliest_date, max(revenue_date) AS latest_date
FROM raw_revenues
WHERE id IS NOT NULL

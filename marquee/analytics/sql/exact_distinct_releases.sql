SELECT distributor, year(revenue_date) AS year, count(*) AS row_count,
    count(DISTINCT id) AS releases
FROM raw_revenues
WHERE id IS NOT NULL AND revenue_date IS NOT NULL AND distributor IS NOT NULL
GROUP BY CUBE (1, 2)

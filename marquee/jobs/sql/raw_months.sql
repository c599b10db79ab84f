SELECT coalesce(strftime(revenue_date, '%Y-%m'), 'undated') AS revenue_month,
    count(*) AS row_count,
    count(DISTINCT raw_revenues) AS distinct_rows,
    count(DISTINCT ingestion_timestamp) AS load_count,
    max(ingestion_timestamp) AS last_loaded
FROM raw_revenues
GROUP BY 1

WITH delays AS (
    SELECT id, revenue_date, (min(ingestion_timestamp)::DATE - revenue_date)::INTEGER AS delay
    FROM raw_revenues
    GROUP BY id, revenue_date
), ranked AS (
    SELECT distributor, delay,
        100 * count(*) OVER (PARTITION BY distributor ORDER BY delay) AS covered,
        count(*) OVER (PARTITION BY distributor) AS n
    FROM ${stage_revenue}
    JOIN delays USING (id, revenue_date)
)
SELECT distributor, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_count,
    min(delay) FILTER (covered >= 50 * n) AS median_delay,
    min(delay) FILTER (covered >= 99 * n) AS p99_delay, max(delay) AS max_delay
FROM ranked
GROUP BY distributor

WITH checks AS (
    SELECT unnest(generate_series(
        min(ingestion_timestamp)::DATE + INTERVAL 36 HOUR,
        TIMESTAMP '2025-03-20 12:00:00',
        INTERVAL 1 DAY
    )) AS checked_at
    FROM raw_revenues
)
SELECT checked_at, ingestion_timestamp AS last_loaded_at,
    (epoch_us(checked_at) - epoch_us(ingestion_timestamp)) / 3600e6 AS age_hours,
    if(age_hours > 48, 'error', if(age_hours > 24, 'warn', 'pass')) AS status
FROM checks
ASOF JOIN (SELECT DISTINCT ingestion_timestamp FROM raw_revenues)
    ON checked_at >= ingestion_timestamp

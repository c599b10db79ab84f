WITH raw_revenues AS (
    SELECT id, revenue_date, title, revenue, theaters, distributor, landed_at AS ingestion_timestamp
    FROM ${validated_lines}
    WHERE status = 'ok'
)
SELECT * FROM ${stage_revenue}

SELECT id, revenue_date, title, revenue, theaters, distributor,
    if(landed_at < DATE '2023-07-01', NULL, currency) AS currency,
    if(landed_at < DATE '2023-07-01', 1, 2) AS batch
FROM ${validated_lines}
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY id, revenue_date ORDER BY landed_at DESC, file_name DESC, place DESC
) = 1

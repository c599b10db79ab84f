SELECT id, revenue_date, title AS original_title, clean_title, revenue_value AS revenue,
    theaters_value AS theaters, distributor, ingestion_timestamp
FROM ${typed_raw_rows} r
LEFT JOIN ${clean_titles} USING (title)
WHERE id IS NOT NULL AND revenue_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, revenue_date
    ORDER BY ingestion_timestamp DESC, r.revenue DESC NULLS LAST, r.theaters DESC NULLS LAST,
        title DESC NULLS LAST, distributor DESC NULLS LAST
) = 1

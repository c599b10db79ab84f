WITH newest AS (
    FROM ${classified_answers}
    QUALIFY row_number() OVER (PARTITION BY clean_title ORDER BY requested_at DESC, request_id DESC)
        = 1
)
SELECT *,
    CASE
        WHEN NOT is_due THEN 'not_due'
        WHEN outcome = 'found' THEN 'fetched'
        WHEN outcome IN ('not_found', 'failed') THEN 'error'
        ELSE 'waiting'
    END AS action
FROM ${titles_with_state}
LEFT JOIN newest USING (clean_title)

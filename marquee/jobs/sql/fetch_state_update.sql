SELECT clean_title,
    greatest(s.last_fetched_date, max(requested_at::DATE) FILTER (outcome = 'found'))
        AS last_fetched_date,
    greatest(s.last_error_date, max(requested_at::DATE) FILTER (outcome IN ('not_found', 'failed')))
        AS last_error_date
FROM fetch_state s
LEFT JOIN ${lookup_outcomes} USING (clean_title)
GROUP BY clean_title, s.last_fetched_date, s.last_error_date

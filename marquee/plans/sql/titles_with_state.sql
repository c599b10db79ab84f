SELECT clean_title, max_date, s.last_fetched_date, s.last_error_date,
    coalesce(s.last_fetched_date < DATE '2025-03-13', true)
        AND coalesce(s.last_error_date < DATE '2025-03-13', true) AS is_due
FROM ${fetch_list}
LEFT JOIN fetch_state s USING (clean_title)

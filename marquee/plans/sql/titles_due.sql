SELECT clean_title, max_date,
    row_number() OVER (ORDER BY max_date DESC, clean_title NULLS LAST) AS position
FROM ${titles_with_state}
WHERE is_due

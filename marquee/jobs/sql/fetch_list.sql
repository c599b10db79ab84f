SELECT clean_title, max(revenue_date) AS max_date, NULL::DATE AS last_fetched_date,
    NULL::DATE AS last_error_date
FROM ${stage_revenue}
GROUP BY clean_title

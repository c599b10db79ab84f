SELECT clean_title, max_date,
    if(action = 'fetched', DATE '2025-03-20', last_fetched_date) AS last_fetched_date,
    if(action = 'error', DATE '2025-03-20', last_error_date) AS last_error_date,
    action, if(action = 'fetched', imdb_id, NULL) AS imdb_id
FROM ${lookup_actions}

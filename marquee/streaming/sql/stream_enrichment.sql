WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY clean_title ORDER BY requested_at, request_id) AS turn
    FROM ${lookup_outcomes}
    WHERE outcome <> 'quota' AND clean_title IS NOT NULL
)
SELECT clean_title, count(*) AS attempts, arg_max(outcome, turn) AS last_outcome,
    arg_max(imdb_id, turn) FILTER (outcome = 'found') AS imdb_id,
    max(requested_at::DATE) FILTER (outcome = 'found') AS last_fetched_date,
    max(requested_at::DATE) FILTER (outcome <> 'found') AS last_error_date,
    count(*) - coalesce(max(turn) FILTER (outcome = 'found'), 0) AS error_streak
FROM attempts
GROUP BY clean_title

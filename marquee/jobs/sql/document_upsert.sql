WITH candidates AS (
    SELECT imdb_id, body AS payload, requested_at::DATE AS last_updated,
        if(imdb_id IN (SELECT imdb_id FROM movie_documents), 'replaced', 'inserted') AS change
    FROM ${classified_answers}
    WHERE outcome = 'found'
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT * FROM (SELECT * FROM candidates UNION ALL SELECT *, 'kept' FROM movie_documents)
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY last_updated DESC, change = 'kept') = 1

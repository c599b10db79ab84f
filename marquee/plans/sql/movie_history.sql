WITH observations AS (
    SELECT imdb_id, payload, last_updated::TIMESTAMP AS valid_from, NULL AS request_id
    FROM movie_documents
    UNION ALL
    SELECT imdb_id, body, requested_at, request_id
    FROM ${classified_answers}
    WHERE outcome = 'found'
), counted AS (
    WITH movie_documents AS (FROM observations)
    SELECT *, to_json([title, imdb_rating::VARCHAR, imdb_votes::VARCHAR, box_office_total::VARCHAR])
        AS tracked
    FROM ${document_fields}
    QUALIFY row_number() OVER (PARTITION BY imdb_id, valid_from ORDER BY request_id DESC NULLS LAST)
        = 1
), changes AS (
    FROM counted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY imdb_id ORDER BY valid_from)
)
SELECT imdb_id, (row_number() OVER history)::INTEGER AS version, title, imdb_rating, imdb_votes,
    box_office_total, valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY imdb_id ORDER BY valid_from)

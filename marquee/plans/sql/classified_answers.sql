WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM lookup_responses
)
SELECT request_id, requested_at, clean_title,
    CASE
        WHEN http_status = 401 THEN 'quota'
        WHEN http_status IS DISTINCT FROM 200 OR json_type(document) IS DISTINCT FROM 'OBJECT'
            THEN 'failed'
        WHEN (document ->> 'Response') = 'True'
            THEN if((document ->> 'imdbID') IS NULL, 'failed', 'found')
        WHEN (document ->> 'Error') = 'Request limit reached!' THEN 'quota'
        ELSE 'not_found'
    END AS outcome,
    CASE WHEN outcome = 'found' THEN document ->> 'imdbID' END AS imdb_id,
    body
FROM parsed

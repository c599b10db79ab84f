WITH ingested AS MATERIALIZED ${raw_ingest_job},
fetched AS (
    WITH raw_revenues AS (FROM ingested)
    SELECT imdb_id, body AS payload, DATE '2025-03-20' AS last_updated
    FROM ${lookup_actions}
    WHERE action = 'fetched'
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at DESC, request_id DESC) = 1
), enriched AS MATERIALIZED (
    SELECT * FROM fetched UNION ALL SELECT * FROM movie_documents ANTI JOIN fetched USING (imdb_id)
)
SELECT * FROM (
    WITH raw_revenues AS (FROM ingested), movie_documents AS (FROM enriched)
    SELECT * FROM ${weekly_fact}
)

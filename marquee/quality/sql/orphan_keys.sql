WITH refetched AS (SELECT * EXCLUDE (change) FROM ${document_upsert}),
rebuilt AS (WITH movie_documents AS (FROM refetched) SELECT * FROM ${dim_movies}),
facts AS (
    SELECT 'daily_fact' AS table_name, movie_key, revenue FROM ${daily_fact}
    UNION ALL
    SELECT 'weekly_fact', movie_key, weekly_revenue FROM ${weekly_fact}
)
SELECT table_name, facts.movie_key, imdb_id, rebuilt.movie_key AS new_movie_key,
    count(*) AS orphan_rows, sum(revenue) AS revenue
FROM facts
JOIN ${dim_movies} USING (movie_key)
LEFT JOIN rebuilt USING (imdb_id)
WHERE facts.movie_key NOT IN (SELECT movie_key FROM rebuilt)
GROUP BY ALL

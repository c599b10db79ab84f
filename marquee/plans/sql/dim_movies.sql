SELECT md5(imdb_id || '-' || last_updated) AS movie_key, imdb_id, title,
    title.lower().regexp_replace('[^a-z0-9 ]', '').trim(' ') AS clean_title,
    year, rated, released_date, runtime_minutes, director, actors, box_office_total, imdb_rating,
    imdb_votes, last_updated
FROM ${document_fields}
WHERE year IS NOT NULL

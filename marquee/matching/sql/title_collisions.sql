WITH shared AS (
    SELECT clean_title, count(*) AS movie_count,
        string_agg(imdb_id, ',' ORDER BY imdb_id) AS imdb_ids
    FROM ${dim_movies}
    WHERE clean_title IS NOT NULL
    GROUP BY clean_title
    HAVING count(*) > 1
)
SELECT shared.*, count(id) AS staged_rows, count(id) * (movie_count - 1) AS extra_rows,
    coalesce(sum(revenue), 0) * (movie_count - 1) AS extra_revenue
FROM shared
LEFT JOIN ${stage_revenue} USING (clean_title)
GROUP BY 1, 2, 3

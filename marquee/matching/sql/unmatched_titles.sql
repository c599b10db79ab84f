WITH movies AS ${dim_movies},
titles AS (
    SELECT clean_title, count(DISTINCT id) AS release_count, count(*) AS row_count,
        sum(revenue) AS revenue, regexp_replace(clean_title, '[^a-z0-9]', '', 'g') AS bare
    FROM ${stage_revenue} ANTI JOIN movies USING (clean_title)
    GROUP BY clean_title
)
SELECT titles.* EXCLUDE (bare),
    if(coalesce(bare, '') = '', 'no_title', if(count(imdb_id) > 0, 'punctuation', 'no_movie'))
        AS reason,
    min(imdb_id) AS candidate_imdb_id
FROM titles
LEFT JOIN movies ON nullif(bare, '') = regexp_replace(movies.clean_title, '[^a-z0-9]', '', 'g')
GROUP BY titles.clean_title, release_count, row_count, revenue, bare

WITH releases AS (
    SELECT id, clean_title, min(revenue_date) AS first_date, sum(revenue) AS revenue
    FROM ${stage_revenue}
    GROUP BY ALL
)
SELECT id, clean_title, count(*) OVER (PARTITION BY id, clean_title) AS candidate_count, first_date,
    imdb_id, (first_date - released_date)::INTEGER AS days_from_release, revenue
FROM releases
JOIN ${dim_movies} USING (clean_title)
QUALIFY row_number() OVER (
    PARTITION BY id, clean_title ORDER BY abs(days_from_release) NULLS LAST, imdb_id
) = 1

SELECT *
FROM ${dim_movies}
LEFT JOIN (SELECT movie_key, sum(revenue) AS gross FROM ${daily_fact} GROUP BY 1) USING (movie_key)

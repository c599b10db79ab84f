SELECT row_number() OVER (ORDER BY title NULLS LAST) AS position, title
FROM ${dim_movies}
GROUP BY title

SELECT * FROM ${daily_fact} JOIN ${dim_movies} USING (movie_key)

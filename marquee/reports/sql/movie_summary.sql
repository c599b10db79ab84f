SELECT title, year, director, imdb_rating, released_date, sum(revenue) AS total_revenue,
    avg(theaters) AS avg_theaters, max(revenue) AS max_daily_revenue
FROM ${movie_revenue_rows}
GROUP BY ALL

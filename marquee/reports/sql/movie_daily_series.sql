SELECT title, revenue_date, revenue, theaters, revenue_per_theater
FROM ${movie_revenue_rows}
WHERE date_key IS NOT NULL AND title = (SELECT title FROM ${top_titles_all_time} WHERE position = 1)

SELECT title, weeks.year, week_of_year_iso, weekly_revenue, weekly_theaters, week_start_date,
    week_end_date, revenue_change_percentage, drop_percentage, run_stage, performance_category,
    cumulative_revenue
FROM ${weekly_fact} weeks
JOIN ${dim_movies} USING (movie_key)
WHERE title = (SELECT title FROM ${top_titles_all_time} WHERE position = 1)

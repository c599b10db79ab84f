SELECT imdb_id, date_trunc('week', revenue_date)::DATE AS week_start,
    sum(revenue) AS weekly_revenue, avg(theaters) AS avg_theaters,
    count(DISTINCT revenue_date)::INTEGER AS days
FROM ${stage_revenue}
JOIN ${dim_movies} USING (clean_title)
GROUP BY ALL

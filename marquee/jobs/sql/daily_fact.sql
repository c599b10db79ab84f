SELECT md5(id || '-' || revenue_date) AS revenue_key, date_key, movie_key, distributor_key,
    revenue, theaters, revenue_date,
    if(theaters > 0, revenue::DOUBLE / theaters, 0) AS revenue_per_theater,
    (revenue - lag(revenue) OVER series)::DOUBLE / nullif(lag(revenue) OVER series, 0)::DOUBLE
        AS day_over_day_change,
    if(revenue > 0, 1 - (lead(revenue) OVER series)::DOUBLE / revenue::DOUBLE, NULL)
        AS drop_percentage,
    row_number() OVER series AS day_number,
    (revenue_date - released_date)::INTEGER AS days_since_release
FROM ${stage_revenue}
LEFT JOIN ${dim_movies} USING (clean_title)
LEFT JOIN ${dim_distributors} USING (distributor)
LEFT JOIN ${dim_dates} calendar ON calendar.date = revenue_date
WINDOW series AS (PARTITION BY movie_key, if(movie_key IS NULL, id, NULL) ORDER BY revenue_date, id)

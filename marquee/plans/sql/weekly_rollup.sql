WITH weeks AS (
    SELECT movie_key, year(revenue_date)::INTEGER AS year,
        week(revenue_date)::INTEGER AS week_of_year_iso,
        sum(revenue) AS weekly_revenue, avg(theaters) AS avg_weekly_theaters,
        min(revenue_date) AS week_start_date, max(revenue_date) AS week_end_date,
        count(DISTINCT revenue_date) AS days_in_week,
        min(revenue_date) FILTER (revenue > 0) AS first_revenue_date,
        max(revenue_date) FILTER (revenue > 0) AS last_revenue_date,
        count(*) FILTER (theaters > 0) AS days_in_theaters,
        (sum(revenue) * 100)::HUGEINT * count(theaters) AS dividend,
        nullif(sum(theaters), 0) AS divisor
    FROM ${daily_fact}
    WHERE movie_key IS NOT NULL AND date_key IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT weeks.* EXCLUDE (dividend, divisor),
    (sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor))))
        ::DOUBLE / 100 AS avg_revenue_per_theater,
    released_date,
    (trunc((week_start_date - released_date) / 7) + 1)::INTEGER AS week_number_since_release,
    CASE
        WHEN coalesce(week_number_since_release > 8, true) THEN 'Late Run'
        WHEN week_number_since_release > 4 THEN 'Mid Run'
        ELSE if(week_number_since_release = 1, 'Opening Week', 'Early Weeks')
    END AS run_stage
FROM weeks
JOIN ${dim_movies} USING (movie_key)

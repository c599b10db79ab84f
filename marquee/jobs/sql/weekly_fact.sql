WITH neighbours AS (
    SELECT *, weekly_revenue AS own, lag(weekly_revenue) OVER run AS earlier,
        lead(weekly_revenue) OVER run AS later,
        lag(avg_weekly_theaters) OVER run AS earlier_theaters,
        sum(weekly_revenue) OVER run AS cumulative_revenue
    FROM ${weekly_rollup}
    WINDOW run AS (PARTITION BY movie_key ORDER BY year, week_of_year_iso)
)
SELECT md5(concat_ws('-', movie_key, year, week_of_year_iso)) AS weekly_revenue_key, movie_key,
    year, week_of_year_iso, week_number_since_release, weekly_revenue,
    avg_weekly_theaters AS weekly_theaters, earlier AS previous_week_revenue,
    own - coalesce(earlier, 0) AS revenue_change,
    (own - earlier)::DOUBLE / nullif(earlier, 0)::DOUBLE AS revenue_change_percentage,
    (avg_weekly_theaters - earlier_theaters) / nullif(earlier_theaters, 0)
        AS theater_change_percentage,
    avg_revenue_per_theater AS revenue_per_theater,
    if(own > 0, 1 - later::DOUBLE / own::DOUBLE, NULL) AS drop_percentage,
    days_in_week, days_in_theaters, week_start_date, week_end_date, first_revenue_date,
    last_revenue_date, released_date, run_stage, cumulative_revenue,
    CASE
        WHEN week_number_since_release = 1 THEN 'Opening'
        WHEN drop_percentage IS NULL THEN 'Unknown'
        WHEN 5 * later > 4 * own THEN 'Stable'
        ELSE if(2 * later < own, 'Significant Drop', 'Moderate Drop')
    END AS performance_category
FROM neighbours

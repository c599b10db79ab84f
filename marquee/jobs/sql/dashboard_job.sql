WITH earlier AS (FROM raw_revenues WHERE ingestion_timestamp < DATE '2025-03-01')
SELECT report, section, position::BIGINT AS position, label, day, revenue::DECIMAL(38, 2) AS revenue
FROM (
    WITH raw_revenues AS (FROM earlier)
    SELECT 'date_bounds', unnest(['earliest', 'latest']), NULL, NULL,
        unnest([earliest_date, latest_date]), NULL
    FROM ${date_bounds}
    UNION ALL SELECT 'top_titles_all_time', NULL, position, title, NULL, total_revenue
    FROM ${top_titles_all_time}
    UNION ALL SELECT 'top_titles_by_period', period, position, title, start_date, total_revenue
    FROM ${top_titles_by_period}
    UNION ALL SELECT 'revenue_trend', NULL, NULL, NULL, revenue_date, daily_revenue
    FROM ${revenue_trend}
    UNION ALL SELECT 'revenue_trend_by_category', period_days::VARCHAR, NULL, distributor_category,
        revenue_date, daily_revenue
    FROM ${revenue_trend_by_category}
    UNION ALL SELECT 'distributor_share', NULL, position, distributor, NULL, total_revenue
    FROM ${distributor_share}
    UNION ALL SELECT 'distributor_details', NULL, position, distributor, NULL, total_revenue
    FROM ${distributor_details}
    UNION ALL SELECT 'title_list', NULL, position, title, NULL, NULL
    FROM ${title_list}
    UNION ALL SELECT 'movie_summary', NULL, NULL, title, NULL, total_revenue
    FROM ${movie_summary}
    UNION ALL SELECT 'movie_daily_series', NULL, NULL, title, revenue_date, revenue
    FROM ${movie_daily_series}
    UNION ALL SELECT 'movie_weekly_series', NULL, NULL, title, week_start_date, weekly_revenue
    FROM ${movie_weekly_series}
) reports (report, section, position, label, day, revenue)

WITH cells AS MATERIALIZED (
    SELECT 'dim_dates' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_dates})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_distributors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_distributors})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_movies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_movies})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'daily_fact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${daily_fact})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weekly_fact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${weekly_fact})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name, check_name
    FROM (VALUES
        ('dim_dates', 'unique', 'date_key date'),
        ('dim_dates', 'not_null', 'date_key date year month day iso_day_of_week quarter'),
        ('dim_dates', 'not_null', 'day_of_year week_of_year week_of_year_iso is_weekend'),
        ('dim_dates', 'not_null', 'month_name day_name fiscal_year fiscal_quarter'),
        ('dim_distributors', 'unique', 'distributor_key distributor'),
        ('dim_distributors', 'not_null', 'distributor_key distributor total_movies total_revenue'),
        ('dim_movies', 'unique', 'movie_key imdb_id'),
        ('dim_movies', 'not_null', 'movie_key imdb_id title clean_title year'),
        ('daily_fact', 'unique', 'revenue_key'),
        ('daily_fact', 'positive_value', 'revenue theaters'),
        ('daily_fact', 'relationships', 'date_key movie_key distributor_key'),
        ('daily_fact', 'not_null', 'revenue_key revenue theaters revenue_date day_number'),
        ('daily_fact', 'not_null', 'days_since_release'),
        ('weekly_fact', 'unique', 'weekly_revenue_key'),
        ('weekly_fact', 'positive_value', 'weekly_revenue cumulative_revenue'),
        ('weekly_fact', 'relationships', 'movie_key'),
        ('weekly_fact', 'not_null', 'weekly_revenue_key weekly_revenue cumulative_revenue year'),
        ('weekly_fact', 'not_null', 'week_of_year_iso week_number_since_release weekly_theaters'),
        ('weekly_fact', 'not_null', 'days_in_week days_in_theaters week_start_date week_end_date'),
        ('weekly_fact', 'not_null', 'released_date')
    ) rules (table_name, check_name, names)
), cell_counts AS (
    SELECT table_name, column_name, cell, count(*) AS n,
        bool_or(table_name LIKE 'dim%') OVER (PARTITION BY column_name, cell) AS in_dimension
    FROM cells
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, check_name,
    coalesce(sum(CASE check_name
        WHEN 'unique' THEN if(cell IS NOT NULL AND n > 1, 1, 0)
        WHEN 'not_null' THEN if(cell IS NULL, n, 0)
        WHEN 'positive_value' THEN if(TRY_CAST(cell AS DOUBLE) <= 0, n, 0)
        ELSE if(cell IS NOT NULL AND NOT in_dimension, n, 0)
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM declared
LEFT JOIN cell_counts USING (table_name, column_name)
GROUP BY 1, 2, 3

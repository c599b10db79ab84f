WITH moves AS (
    SELECT run_stage, performance_category AS from_category,
        lead(performance_category) OVER (PARTITION BY movie_key ORDER BY year, week_of_year_iso)
            AS to_category
    FROM ${weekly_fact}
)
SELECT *, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY run_stage, from_category) AS share
FROM moves
WHERE to_category IS NOT NULL
GROUP BY 1, 2, 3

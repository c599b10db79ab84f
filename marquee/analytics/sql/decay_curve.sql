WITH weeks AS ${release_weeks},
openings AS (
    SELECT id, revenue AS opening,
        if(theaters IS NULL, 'unknown', if(theaters >= 600, 'wide', 'limited')) AS width,
        count(*) OVER (PARTITION BY width) AS opened
    FROM weeks
    WHERE run_week = 1
), ranked AS (
    SELECT *, revenue::DOUBLE / opening::DOUBLE AS retention,
        count(*) OVER (PARTITION BY width, run_week ORDER BY retention) AS covered,
        count(*) OVER (PARTITION BY width, run_week) AS n
    FROM weeks
    JOIN openings USING (id)
)
SELECT width, run_week, count(*) AS release_count, count(*) / opened AS still_running,
    min(retention) FILTER (4 * covered >= n) AS p25,
    min(retention) FILTER (2 * covered >= n) AS p50,
    min(retention) FILTER (4 * covered >= 3 * n) AS p75
FROM ranked
GROUP BY width, run_week, opened

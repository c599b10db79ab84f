WITH weeks AS (
    SELECT id, run_week, first_date, first_date + 7 * (run_week - 1) AS week_start,
        sum(revenue) AS revenue, count(*)::INTEGER AS days, max(theaters) AS theaters
    FROM ${run_days}
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY id ORDER BY run_week) AS cumulative_revenue FROM weeks

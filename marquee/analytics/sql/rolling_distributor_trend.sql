WITH sums AS (
    SELECT *, sum(revenue) OVER (history RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
        sum(revenue) OVER (history RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
        coalesce(sum(revenue) OVER (
            history RANGE BETWEEN INTERVAL 391 DAYS PRECEDING AND INTERVAL 364 DAYS PRECEDING
        ), 0) AS year_ago_28d
    FROM ${distributor_days}
    WINDOW history AS (PARTITION BY distributor ORDER BY revenue_date)
)
SELECT *, if(year_ago_28d > 0, revenue_28d::DOUBLE / year_ago_28d::DOUBLE - 1, NULL) AS year_change
FROM sums

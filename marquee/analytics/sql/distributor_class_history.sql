WITH totals AS (
    SELECT distributor, revenue_date AS valid_from,
        sum(revenue) OVER (PARTITION BY distributor ORDER BY revenue_date) AS so_far,
        if(so_far > 1000000000, 'Major', if(so_far > 100000000, 'Medium', 'Minor')) AS category
    FROM ${distributor_days}
), changes AS (
    FROM totals
    QUALIFY category IS DISTINCT FROM
        lag(category) OVER (PARTITION BY distributor ORDER BY valid_from)
)
SELECT distributor, valid_from,
    lead(valid_from) OVER (PARTITION BY distributor ORDER BY valid_from) AS valid_to,
    category AS distributor_category, so_far AS cumulative_revenue
FROM changes

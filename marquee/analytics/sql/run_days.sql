SELECT *, min(revenue_date) OVER (PARTITION BY id) AS first_date,
    ((revenue_date - first_date) // 7 + 1)::INTEGER AS run_week
FROM ${stage_revenue}
WHERE revenue > 0 AND revenue_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'

SELECT distributor, revenue_date, coalesce(sum(revenue), 0) AS revenue
FROM ${stage_revenue}
WHERE distributor IS NOT NULL
GROUP BY distributor, revenue_date

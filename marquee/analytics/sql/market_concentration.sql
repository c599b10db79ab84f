WITH shares AS (
    SELECT date_trunc('month', revenue_date)::DATE AS month_start, distributor, sum(revenue) AS own,
        own::DOUBLE / (sum(own) OVER (PARTITION BY month_start))::DOUBLE AS share,
        row_number() OVER (PARTITION BY month_start ORDER BY own DESC, distributor) AS place
    FROM ${stage_revenue}
    WHERE revenue > 0 AND distributor IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start, sum(own) AS revenue, count(*) AS distributor_count,
    arg_min(distributor, place) AS leader, max(share) AS leader_share,
    sum(share) FILTER (place <= 4) AS top4_share, sum(share * share) AS concentration
FROM shares
GROUP BY month_start

WITH largest AS (
    SELECT (row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, distributor))::INTEGER
            AS position,
        distributor, sum(revenue) AS total_revenue, count(DISTINCT movie_key) AS movie_count
    FROM ${daily_fact}
    JOIN ${dim_distributors} USING (distributor_key)
    WHERE movie_key IS NOT NULL
    GROUP BY distributor
    QUALIFY position <= 10
)
SELECT *, total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS share
FROM largest

WITH merged AS (
    SELECT distributor, distributor_category,
        first_value(distributor) OVER (alike ORDER BY total_revenue DESC, distributor) AS main_name,
        count(*) OVER alike AS spelling_count, sum(total_revenue) OVER alike AS merged_revenue
    FROM ${dim_distributors}
    WINDOW alike AS (PARTITION BY regexp_replace(trim(lower(distributor), ' '), ' +', ' ', 'g'))
)
SELECT * EXCLUDE (distributor_category),
    if(merged_revenue > 1000000000, 'Major', if(merged_revenue > 100000000, 'Medium', 'Minor'))
        AS merged_category,
    merged_category <> distributor_category AS category_changes
FROM merged

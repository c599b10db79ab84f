SELECT (row_number() OVER (ORDER BY total_revenue DESC, distributor))::INTEGER AS position,
    * EXCLUDE (distributor_key)
FROM ${dim_distributors}
QUALIFY position <= 20

SELECT md5(distributor) AS distributor_key, distributor, count(DISTINCT id) AS total_movies,
    min(revenue_date) AS first_appearance_date, max(revenue_date) AS last_appearance_date,
    coalesce(sum(revenue), 0) AS total_revenue, coalesce(avg(revenue), 0) AS avg_revenue_per_movie,
    if(total_revenue > 1000000000, 'Major', if(total_revenue > 100000000, 'Medium', 'Minor'))
        AS distributor_category
FROM ${stage_revenue}
WHERE distributor IS NOT NULL
GROUP BY distributor

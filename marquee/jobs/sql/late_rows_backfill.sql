SELECT DISTINCT f.* EXCLUDE (mark),
    if(EXISTS (FROM raw_revenues r WHERE r.id = f.id AND r.revenue_date = f.revenue_date),
        'restated', 'missing') AS kind,
    (mark - revenue_date)::INTEGER AS days_behind
FROM ${marked_feed} f
WHERE id IS NOT NULL AND revenue_date <= mark AND NOT EXISTS (
    FROM raw_revenues r
    WHERE r.id = f.id AND r.revenue_date = f.revenue_date
        AND r.title IS NOT DISTINCT FROM f.title AND r.revenue IS NOT DISTINCT FROM f.revenue
        AND r.theaters IS NOT DISTINCT FROM f.theaters
        AND r.distributor IS NOT DISTINCT FROM f.distributor
)

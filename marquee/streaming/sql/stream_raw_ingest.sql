SELECT DISTINCT id, revenue_date, title, revenue, theaters, distributor
FROM revenue_feed ANTI JOIN raw_revenues USING (id, revenue_date)
WHERE id IS NOT NULL AND revenue_date IS NOT NULL

SELECT * FROM ${marked_feed} ANTI JOIN raw_revenues USING (id, revenue_date)
WHERE revenue_date > mark

WITH staged AS ${stage_revenue},
known AS (
    SELECT id, revenue_date AS known_date, revenue AS low, lead(revenue) OVER run AS high,
        (lead(revenue_date) OVER run - revenue_date)::INTEGER AS span
    FROM staged
    WHERE revenue IS NOT NULL
    WINDOW run AS (PARTITION BY id ORDER BY revenue_date)
), gaps AS (
    SELECT *, unnest(range(1, span))::INTEGER AS step FROM known WHERE span BETWEEN 2 AND 7
)
SELECT gaps.id, known_date + step AS revenue_date, span - 1 AS gap_days,
    low::DOUBLE + (high::DOUBLE - low::DOUBLE) * step / span AS estimated_revenue,
    if(staged.id IS NULL, 'absent', 'unreadable') AS reason
FROM gaps
LEFT JOIN staged ON staged.id = gaps.id AND staged.revenue_date = known_date + step

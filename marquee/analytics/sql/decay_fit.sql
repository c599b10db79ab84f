SELECT id, count(*)::INTEGER AS weeks_used,
    exp(regr_intercept(ln(revenue), run_week - 1)) AS fitted_opening,
    exp(regr_slope(ln(revenue), run_week - 1)) AS weekly_retention,
    if(count(DISTINCT revenue) > 1, corr(ln(revenue), run_week) ** 2, NULL) AS r_squared
FROM ${release_weeks}
WHERE days = 7
GROUP BY id
HAVING count(*) >= 3

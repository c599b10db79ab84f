SELECT md5(d::VARCHAR) AS date_key, d AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
    day(d)::INTEGER AS day, isodow(d)::INTEGER AS iso_day_of_week, quarter(d)::INTEGER AS quarter,
    dayofyear(d)::INTEGER AS day_of_year, week(d)::INTEGER AS week_of_year,
    week(d)::INTEGER AS week_of_year_iso, isodow(d) > 5 AS is_weekend, monthname(d) AS month_name,
    dayname(d) AS day_name, (year(d) + if(month(d) BETWEEN 3 AND 11, 1, 0))::INTEGER AS fiscal_year,
    quarter(d - INTERVAL 2 MONTH)::INTEGER AS fiscal_quarter
FROM (
    SELECT unnest(generate_series(DATE '2000-01-01', DATE '2030-12-30', INTERVAL 1 DAY))::DATE AS d
)

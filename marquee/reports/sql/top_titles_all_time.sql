SELECT (row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, title))::INTEGER AS position,
    title, sum(revenue) AS total_revenue
FROM ${movie_revenue_rows}
GROUP BY title
QUALIFY position <= 20

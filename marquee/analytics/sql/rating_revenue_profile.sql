SELECT year, rated, count(*) AS movie_count, median(gross::DOUBLE) AS median_gross,
    avg(imdb_rating) AS avg_rating,
    CASE WHEN count(imdb_rating) >= 3 AND count(DISTINCT imdb_rating) > 1
            AND count(DISTINCT gross) FILTER (imdb_rating IS NOT NULL) > 1
        THEN corr(imdb_rating, ln(gross)) END AS rating_correlation
FROM ${movie_gross}
WHERE gross > 0
GROUP BY year, rated

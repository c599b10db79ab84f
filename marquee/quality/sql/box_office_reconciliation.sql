SELECT imdb_id, title, box_office_total, gross AS reported_revenue,
    gross - box_office_total AS difference,
    CASE
        WHEN difference IS NULL OR box_office_total <= 0 THEN 'unknown'
        WHEN 20 * abs(difference) <= box_office_total THEN 'agrees'
        ELSE if(difference > 0, 'over', 'under')
    END AS status
FROM ${movie_gross}

WITH showings AS (
    SELECT *,
        CASE
            WHEN regexp_matches(original_title, 'Re-release|Remaster|Anniversary') THEN 'reissue'
            WHEN regexp_matches(original_title, 'IMAX|3D|4K|HD') THEN 'premium'
            ELSE 'standard'
        END AS kind
    FROM ${stage_revenue}
    WHERE clean_title <> ''
)
SELECT clean_title, count(DISTINCT id) AS release_count,
    coalesce(sum(revenue) FILTER (kind = 'standard'), 0) AS standard_revenue,
    coalesce(sum(revenue) FILTER (kind = 'reissue'), 0) AS reissue_revenue,
    coalesce(sum(revenue) FILTER (kind = 'premium'), 0) AS premium_revenue,
    if(sum(revenue) > 0, (reissue_revenue + premium_revenue)::DOUBLE / sum(revenue)::DOUBLE, NULL)
        AS extra_share
FROM showings
GROUP BY clean_title
HAVING bool_or(kind <> 'standard')

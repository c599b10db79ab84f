WITH RECURSIVE staged AS ${stage_revenue},
links AS (
    SELECT DISTINCT member, 't' || clean_title AS title
    FROM (
        SELECT 'r' || id AS member, clean_title FROM staged
        UNION ALL
        SELECT 'm' || imdb_id, clean_title FROM ${dim_movies}
        UNION ALL
        SELECT 'm' || imdb_id, clean_title FROM ${lookup_outcomes} WHERE outcome = 'found'
    )
    WHERE clean_title <> ''
), steps AS MATERIALIZED (
    SELECT unnest([member, title]) AS node, unnest([title, member]) AS onward FROM links
), reached AS (
    SELECT DISTINCT id, 'r' || id AS node FROM staged
    UNION
    SELECT id, onward FROM reached JOIN steps USING (node)
)
SELECT id, min(node[2:]) FILTER (node[1] = 'r') AS group_id,
    count(*) FILTER (node[1] = 'r') AS release_count,
    count(*) FILTER (node[1] = 't') AS title_count,
    count(*) FILTER (node[1] = 'm') AS movie_count
FROM reached
GROUP BY id

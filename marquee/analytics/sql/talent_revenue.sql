WITH lists AS (
    SELECT imdb_id, coalesce(gross, 0) AS gross, imdb_rating,
        unnest(['director', 'actor']) AS role, unnest([director, actors]) AS people
    FROM ${movie_gross}
), credits AS (
    SELECT DISTINCT * EXCLUDE (people), trim(unnest(string_split(people, ',')), ' ') AS person
    FROM lists
)
SELECT person, role, count(*) AS movie_count, sum(gross) AS total_revenue,
    first(imdb_id ORDER BY gross DESC, imdb_id) AS best_imdb_id, avg(imdb_rating) AS avg_rating
FROM credits
WHERE person NOT IN ('', 'N/A')
GROUP BY person, role

WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM movie_documents
), texts AS (
    SELECT *, doc ->> 'Released' AS released,
        translate(doc ->> 'BoxOffice', '$,', '') AS takings,
        doc ->> 'imdbRating' AS rating,
        translate(doc ->> 'imdbVotes', ',', '') AS votes,
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_pattern
    FROM documents
)
SELECT * EXCLUDE (payload, doc, released, takings, rating, votes, number_pattern),
    doc ->> 'Title' AS title,
    CASE WHEN regexp_full_match(doc ->> 'Year', '[0-9]{4}')
        THEN TRY_CAST(doc ->> 'Year' AS INTEGER) END AS year,
    doc ->> 'Rated' AS rated,
    CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d|\d\d? [A-Z][a-z]{2} \d{4}')
        THEN try_strptime(released, ['%Y-%m-%d', '%d %b %Y'])::DATE END AS released_date,
    TRY_CAST(regexp_extract(doc ->> 'Runtime', '[0-9]+') AS INTEGER) AS runtime_minutes,
    doc ->> 'Director' AS director,
    doc ->> 'Actors' AS actors,
    CASE WHEN regexp_full_match(takings, number_pattern)
        THEN TRY_CAST(takings AS DECIMAL(18, 2)) END AS box_office_total,
    CASE WHEN regexp_full_match(rating, number_pattern)
        THEN TRY_CAST(rating AS DECIMAL(3, 1)) END AS imdb_rating,
    CASE WHEN regexp_full_match(votes, number_pattern)
        THEN TRY_CAST(TRY_CAST(votes AS DECIMAL(18, 0)) AS INTEGER) END AS imdb_votes
FROM texts

WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, row_number() OVER () AS number,
        regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM texts
), words AS (
    SELECT is_item, id, number, len(words) AS size,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, number, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(size - 4, 1)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY number) AS size FROM shingles WHERE is_item
)
SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / items.size AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT shingles.is_item
GROUP BY shingles.id, items.id, items.number, items.size
HAVING containment >= 0.8

WITH steps AS (
    SELECT title, count(*) AS row_count,
        title.regexp_replace('\s*(Re-release|Remaster|IMAX|3D|4K|HD).*$', '')
            .regexp_replace('\s*\d+(\s*(th|st|nd|rd))?\s*(Year\s*)?Anniversary.*$', '') AS base
    FROM raw_revenues
    WHERE title IS NOT NULL
    GROUP BY title
)
SELECT title,
    if(regexp_matches(base, '^\(.*\)$'), base, regexp_replace(base, '\s*\([^)]*\)$', ''))
        .regexp_replace('[^\w\s\-:'']', ' ')
        .regexp_replace('\s+', ' ')
        .regexp_replace('\s+(19|20)\d\d$', '')
        .trim(' ')
        .lower() AS clean_title,
    row_count
FROM steps

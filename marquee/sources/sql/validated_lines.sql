WITH split AS (
    SELECT file_name, landed_at,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}|\r$', '', 'g'), '\r?\n') AS lines
    FROM landing_files
), lines AS (
    SELECT file_name, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
            nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[1:-2]), '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
        ] END AS fields
    FROM lines
    WHERE line <> ''
), body AS (
    SELECT *, first_value([lower(field) FOR field IN fields]) OVER whole_file AS header
    FROM parsed
    WINDOW whole_file AS (PARTITION BY file_name ORDER BY place)
    QUALIFY row_number() OVER whole_file > 1
)
SELECT file_name, landed_at, place, line,
    fields[list_position(header, 'id')] AS id,
    CASE WHEN regexp_full_match(fields[list_position(header, 'date')], '\d{4}-\d\d-\d\d')
        THEN TRY_CAST(fields[list_position(header, 'date')] AS DATE) END AS revenue_date,
    fields[list_position(header, 'title')] AS title,
    fields[list_position(header, 'revenue')] AS revenue,
    fields[list_position(header, 'theaters')] AS theaters,
    fields[list_position(header, 'distributor')] AS distributor,
    fields[list_position(header, 'currency')] AS currency,
    CASE
        WHEN NOT coalesce(len(fields) = len(header), false) THEN 'malformed'
        WHEN revenue_date IS NULL THEN 'bad_date'
        WHEN id IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS status
FROM body

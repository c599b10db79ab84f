WITH lines AS ${validated_lines}
SELECT file_name, status, id, revenue_date, title, revenue, theaters, distributor
FROM lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, status, line AS bad_line FROM lines WHERE status <> 'ok'

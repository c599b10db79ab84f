WITH days AS ${whole_calendar}
SELECT * FROM days
WHERE date >= (SELECT min(date) FROM days WHERE release_count > 0)
    AND date <= (SELECT max(date) FROM days WHERE release_count > 0)

SELECT usage_date, coalesce(request_count, 0) + coalesce(gain, 0) AS request_count,
    coalesce(gain, 0) AS added
FROM api_usage_log
FULL JOIN (
    SELECT requested_at::DATE AS usage_date, count(*) FILTER (outcome <> 'quota') AS gain
    FROM ${lookup_outcomes}
    GROUP BY 1
) USING (usage_date)

SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (outcome = 'found') AS found,
    count(*) FILTER (outcome = 'not_found') AS not_found,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'quota') AS quota,
    failed / requests AS failure_rate,
    min(requested_at) FILTER (outcome = 'quota') AS first_quota_at
FROM ${lookup_outcomes}
GROUP BY 1

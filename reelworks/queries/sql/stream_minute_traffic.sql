SELECT
    pod,
    date_trunc('minute', received_at) AS minute_start,
    count(*) AS request_count,
    count(*) FILTER (WHERE url_path = '/api/ping') AS ping_count,
    count(*) FILTER (WHERE url_path = '/api/ping' AND store_error IS NOT NULL) AS failed_pings
FROM requests
WHERE received_at IS NOT NULL
GROUP BY ALL

SELECT
    request_id,
    client_ip,
    row_number() OVER (PARTITION BY client_ip ORDER BY received_at NULLS LAST, request_id) AS running_count
FROM requests
WHERE url_path = '/api/ping' AND store_error IS NULL

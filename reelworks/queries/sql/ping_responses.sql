SELECT
    request_id,
    CASE WHEN store_error IS NULL
        THEN row_number() OVER (PARTITION BY store_error IS NULL ORDER BY received_at NULLS LAST, request_id)
    END AS ping_count,
    '[' || strftime(received_at, '%Y-%m-%d %H:%M:%S') || '] received /api/ping request' AS log_line,
    json_object(
        'status', 'ok',
        'service', 'flask-backend',
        'redis', coalesce('error: ' || store_error, 'ok'),
        'ping_count', ping_count
    )::VARCHAR AS body
FROM requests
WHERE url_path = '/api/ping'

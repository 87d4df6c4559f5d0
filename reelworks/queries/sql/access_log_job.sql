WITH matched AS (
    SELECT
        line_id,
        pod,
        '\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\]' AS time_pattern,
        time_pattern || ' received /api/ping request' AS ping_pattern,
        regexp_extract_all(message, ping_pattern, 1) AS ping_times,
        regexp_extract(
            regexp_replace(message, '^(' || ping_pattern || ')*', ''),
            '^([0-9a-fA-F.:]+) - - ' || time_pattern || ' "([A-Z]+) ([^ "\r\n]+) HTTP/[0-9.]+" (\d{3}) (?:\d+|-)\r?$',
            ['address', 'time', 'method', 'path', 'status']
        ) AS request,
        list_filter(
            list_append(ping_times, request['time']),
            lambda text: strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND text >= '0001'
        ) AS real_times
    FROM backend_log
)
SELECT
    line_id,
    pod,
    CASE
        WHEN len(real_times) = len(ping_times) + 1 THEN 'access'
        WHEN list_has_any(ping_times, real_times) THEN 'ping'
        ELSE 'other'
    END AS kind,
    CASE WHEN kind = 'access' THEN request.address END AS client_ip,
    CASE WHEN kind = 'access' THEN TRY_CAST(request.time AS TIMESTAMP) END AS logged_at,
    CASE WHEN kind = 'access' THEN request.method END AS http_method,
    CASE WHEN kind = 'access' THEN request.path END AS url_path,
    CASE WHEN kind = 'access' THEN TRY_CAST(request.status AS INTEGER) END AS http_status
FROM matched

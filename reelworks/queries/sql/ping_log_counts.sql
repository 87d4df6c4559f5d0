WITH logged AS (
    SELECT
        pod,
        unnest(
            regexp_extract_all(message, '\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] received /api/ping request', 1)
        ) AS text
    FROM backend_log
)
SELECT pod, date_trunc('hour', TRY_CAST(text AS TIMESTAMP)) AS hour_start, count(*) AS ping_count
FROM logged
WHERE strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND text >= '0001'
GROUP BY ALL

WITH measures AS (
    FROM (
        SELECT 'before' AS stage, CAST(COLUMNS('^(year|rating_.*|collect_count)$') AS DOUBLE) AS '\0' FROM typed
        UNION ALL BY NAME
        SELECT 'after' AS stage, CAST(COLUMNS('^(year|rating_.*|collect_count)$') AS DOUBLE) AS '\0' FROM cleaned
    ) UNPIVOT (value FOR column_name IN (year, rating_score, rating_count, collect_count))
)
SELECT
    stage,
    column_name,
    count(value) AS n,
    avg(value) AS mean,
    CASE WHEN count(value) > 1 AND NOT bool_and(isfinite(value)) THEN 'nan'::DOUBLE
        ELSE stddev_samp(value) FILTER (WHERE isfinite(value))
    END AS stddev,
    min(value) AS min,
    max(value) AS max
FROM (
    SELECT stage, unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS column_name
    FROM (VALUES ('before'), ('after')) AS stages (stage)
)
LEFT JOIN measures USING (stage, column_name)
GROUP BY stage, column_name

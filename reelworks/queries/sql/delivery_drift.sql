WITH days AS (
    SELECT DISTINCT delivered_on FROM movie_updates
), sides AS (
    SELECT delivered_on, 0 AS delivered, year, rating_score, rating_count, collect_count FROM usable, days
    UNION ALL
    SELECT delivered_on, 1, year, rating_score, rating_count, collect_count FROM typed_updates
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivered_on, movie_id ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
), shares AS (
    SELECT
        delivered_on, column_name, delivered,
        sum(delivered) OVER (cell ORDER BY value) / nullif(sum(delivered) OVER cell, 0)
            - sum(1 - delivered) OVER (cell ORDER BY value) / nullif(sum(1 - delivered) OVER cell, 0) AS gap
    FROM (
        SELECT delivered_on, delivered, CAST(COLUMNS('^(year|rating_.*|collect_count)$') AS DOUBLE) AS '\0' FROM sides
    ) UNPIVOT (value FOR column_name IN (year, rating_score, rating_count, collect_count))
    WHERE NOT isnan(value)
    WINDOW cell AS (PARTITION BY delivered_on, column_name)
)
SELECT
    delivered_on,
    column_name,
    count(*) FILTER (WHERE delivered = 0) AS catalog_n,
    count(*) FILTER (WHERE delivered = 1) AS delivery_n,
    max(abs(gap)) AS distance
FROM (SELECT delivered_on, unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS column_name FROM days)
LEFT JOIN shares USING (delivered_on, column_name)
GROUP BY ALL

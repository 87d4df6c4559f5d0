WITH judged AS (
    SELECT
        src_order,
        movie_id AS film,
        CASE WHEN movie_id IS NULL THEN 'no_id' WHEN title IS NULL THEN 'no_title' WHEN year IS NULL THEN 'no_year'
            ELSE 'repeat'
        END AS reason
    FROM typed
    WHERE src_order NOT IN (SELECT src_order FROM usable)
)
SELECT judged.src_order, reason, kept.src_order AS kept_src_order, raw.* EXCLUDE (src_order)
FROM judged
JOIN movies_raw AS raw ON raw.src_order = judged.src_order
LEFT JOIN usable AS kept ON kept.movie_id = film AND reason = 'repeat'

WITH measured AS (
    SELECT movie_id, measure, floor(year / 10)::BIGINT * 10 AS decade, measure_value
    FROM (
        SELECT movie_id, year, 'rating_score' AS measure, rating_score AS measure_value FROM usable
        UNION ALL
        SELECT movie_id, year, 'collect_ratio', collect_count / rating_count FROM usable WHERE rating_count > 0
    )
    WHERE isfinite(measure_value)
), quartiles AS (
    SELECT
        measure,
        decade,
        sorted[(len(sorted) + 3) // 4] AS q1,
        sorted[(len(sorted) + 1) // 2] AS median,
        sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT measure, decade, list(measure_value ORDER BY measure_value) AS sorted FROM measured GROUP BY ALL)
)
SELECT * FROM measured JOIN quartiles USING (measure, decade)
WHERE q1 - 1.5 * (q3 - q1) - measure_value > 1e-9 OR measure_value - (q3 + 1.5 * (q3 - q1)) > 1e-9

WITH versions AS (
    SELECT * EXCLUDE (src_order), count(*) AS copies FROM typed WHERE movie_id IS NOT NULL GROUP BY ALL
)
SELECT
    movie_id,
    sum(copies)::BIGINT AS copies,
    count(*) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [collect_count]) > 1 THEN 'collect_count' END,
        CASE WHEN count(DISTINCT [countries]) > 1 THEN 'countries' END,
        CASE WHEN count(DISTINCT [directors]) > 1 THEN 'directors' END,
        CASE WHEN count(DISTINCT [genres]) > 1 THEN 'genres' END,
        CASE WHEN count(DISTINCT [original_title]) > 1 THEN 'original_title' END,
        CASE WHEN count(DISTINCT [rating_count]) > 1 THEN 'rating_count' END,
        CASE WHEN count(DISTINCT [rating_score]) > 1 THEN 'rating_score' END,
        CASE WHEN count(DISTINCT [summary]) > 1 THEN 'summary' END,
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [year]) > 1 THEN 'year' END
    ) AS conflict_columns
FROM versions
GROUP BY movie_id
HAVING sum(copies) > 1

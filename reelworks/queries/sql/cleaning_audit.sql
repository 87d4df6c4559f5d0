WITH complete AS (
    SELECT * FROM typed WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
), counted AS (
    SELECT 'cleaned' AS preparation, count(*) AS rows_complete, count(DISTINCT movie_id) AS rows_after FROM complete
    UNION ALL
    SELECT 'genre_base', count(*), count(DISTINCT movie_id) FROM complete
    WHERE NOT isnan(rating_score) AND genres IS NOT NULL
    UNION ALL
    SELECT 'analysis', count(*), count(DISTINCT movie_id) FROM complete
    WHERE NOT isnan(rating_score) AND genres IS NOT NULL AND countries IS NOT NULL
)
SELECT
    preparation,
    rows_before,
    rows_before - rows_complete AS rows_incomplete,
    rows_complete - rows_after AS rows_repeated,
    rows_after,
    rows_before - rows_after AS rows_removed
FROM counted, (SELECT count(*) AS rows_before FROM typed)

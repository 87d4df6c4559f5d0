WITH fetches AS (
    SELECT *, rating_score IS DISTINCT FROM lag(rating_score) OVER by_time AS is_change
    FROM (
        SELECT DISTINCT movie_id, rating_score, fetched_at, update_id FROM typed_updates
        WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
            AND NOT isnan(rating_score) AND fetched_at IS NOT NULL
    )
    WINDOW by_time AS (PARTITION BY movie_id ORDER BY fetched_at, update_id)
), periods AS (
    SELECT *, count(*) FILTER (WHERE is_change) OVER (PARTITION BY movie_id ORDER BY fetched_at, update_id) AS period
    FROM fetches
)
SELECT
    movie_id,
    first(update_id ORDER BY fetched_at, update_id) AS first_update_id,
    rating_score,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY movie_id ORDER BY period) AS valid_to,
    count(*) AS fetch_count
FROM periods
GROUP BY movie_id, rating_score, period

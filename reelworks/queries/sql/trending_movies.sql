WITH readings AS (
    SELECT fetched_at::DATE AS chart_day, movie_id, title, rating_count FROM typed_updates
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL AND fetched_at IS NOT NULL AND rating_count > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id, fetched_at::DATE ORDER BY fetched_at DESC, update_id DESC) = 1
), gains AS (
    SELECT
        *,
        lag(chart_day) OVER film AS previous_day,
        (rating_count - lag(rating_count) OVER film) / (chart_day - lag(chart_day) OVER film) AS daily_gain
    FROM readings
    WINDOW film AS (PARTITION BY movie_id ORDER BY chart_day)
)
SELECT
    chart_day,
    row_number() OVER (PARTITION BY chart_day ORDER BY daily_gain DESC, movie_id)::INTEGER AS rank,
    movie_id, title, rating_count, previous_day, daily_gain
FROM gains
WHERE daily_gain > 0
QUALIFY rank <= 10

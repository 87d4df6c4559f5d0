SELECT
    movie_id,
    CASE WHEN old.src_order IS NULL THEN 'added' ELSE 'changed' END AS change_type,
    CASE WHEN old.src_order IS NOT NULL THEN concat_ws(
        ',',
        CASE WHEN old.collect_count IS DISTINCT FROM new.collect_count THEN 'collect_count' END,
        CASE WHEN old.countries IS DISTINCT FROM new.countries THEN 'countries' END,
        CASE WHEN old.directors IS DISTINCT FROM new.directors THEN 'directors' END,
        CASE WHEN old.genres IS DISTINCT FROM new.genres THEN 'genres' END,
        CASE WHEN old.original_title IS DISTINCT FROM new.original_title THEN 'original_title' END,
        CASE WHEN old.rating_count IS DISTINCT FROM new.rating_count THEN 'rating_count' END,
        CASE WHEN old.rating_score IS DISTINCT FROM new.rating_score THEN 'rating_score' END,
        CASE WHEN old.summary IS DISTINCT FROM new.summary THEN 'summary' END,
        CASE WHEN old.title IS DISTINCT FROM new.title THEN 'title' END,
        CASE WHEN old.year IS DISTINCT FROM new.year THEN 'year' END
    ) END AS changed_columns,
    old.rating_score AS old_score,
    new.rating_score AS new_score,
    old.rating_count AS old_rating_count,
    new.rating_count AS new_rating_count
FROM latest_updates AS new LEFT JOIN usable AS old USING (movie_id)
WHERE changed_columns IS DISTINCT FROM ''

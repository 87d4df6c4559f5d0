WITH present AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(rating_score) THEN rating_score END AS rating_score)
    FROM typed
    WHERE movie_id IS NOT NULL
)
SELECT
    movie_id,
    any_value(title ORDER BY src_order) AS title,
    any_value(original_title ORDER BY src_order) AS original_title,
    any_value(year ORDER BY src_order) AS year,
    any_value(rating_score ORDER BY src_order) AS rating_score,
    any_value(rating_count ORDER BY src_order) AS rating_count,
    any_value(collect_count ORDER BY src_order) AS collect_count,
    any_value(genres ORDER BY src_order) AS genres,
    any_value(countries ORDER BY src_order) AS countries,
    any_value(directors ORDER BY src_order) AS directors,
    any_value(summary ORDER BY src_order) AS summary,
    (
        (count(title) > 0 AND first(title ORDER BY src_order) IS NULL)::INTEGER
        + (count(original_title) > 0 AND first(original_title ORDER BY src_order) IS NULL)::INTEGER
        + (count(year) > 0 AND first(year ORDER BY src_order) IS NULL)::INTEGER
        + (count(rating_score) > 0 AND first(rating_score ORDER BY src_order) IS NULL)::INTEGER
        + (count(rating_count) > 0 AND first(rating_count ORDER BY src_order) IS NULL)::INTEGER
        + (count(collect_count) > 0 AND first(collect_count ORDER BY src_order) IS NULL)::INTEGER
        + (count(genres) > 0 AND first(genres ORDER BY src_order) IS NULL)::INTEGER
        + (count(countries) > 0 AND first(countries ORDER BY src_order) IS NULL)::INTEGER
        + (count(directors) > 0 AND first(directors ORDER BY src_order) IS NULL)::INTEGER
        + (count(summary) > 0 AND first(summary ORDER BY src_order) IS NULL)::INTEGER
    ) AS recovered_count
FROM present
GROUP BY movie_id

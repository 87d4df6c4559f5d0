SELECT
    movie_id, title, original_title, year, rating_score, rating_count, collect_count, genres, countries,
    directors, summary, src_order,
    count(*) OVER (PARTITION BY movie_id) AS copies
FROM typed
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1

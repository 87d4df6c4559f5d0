SELECT src_order, 'year' AS column_name, movie_id, year::DOUBLE AS bad_value FROM typed
WHERE year NOT BETWEEN 1880 AND 2030
UNION ALL
SELECT src_order, 'rating_score', movie_id, rating_score FROM typed
WHERE rating_score NOT BETWEEN 0 AND 10 AND NOT isnan(rating_score)
UNION ALL
SELECT src_order, 'rating_count', movie_id, rating_count FROM typed WHERE rating_count < 0
UNION ALL
SELECT src_order, 'collect_count', movie_id, collect_count FROM typed WHERE collect_count < 0

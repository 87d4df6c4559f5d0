SELECT
    genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY rating_score DESC, rating_count DESC NULLS LAST, movie_id
    )::INTEGER AS rank,
    movie_id,
    title,
    year,
    rating_score,
    rating_count
FROM (SELECT unnest(list_distinct(string_split(genres, '/'))) AS genre, * FROM films)
WHERE genre <> ''
QUALIFY rank <= 5000

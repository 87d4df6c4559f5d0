SELECT
    genre,
    movie_id,
    rating_score,
    row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC, rating_count DESC NULLS LAST, movie_id) AS rank,
    (rank() OVER (PARTITION BY genre ORDER BY rating_score) - 1) / count(*) OVER (PARTITION BY genre) AS better_than
FROM genre_films

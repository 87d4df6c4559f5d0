SELECT
    genre,
    floor(rating_score * 2)::INTEGER AS half_points,
    count(*) AS movie_count,
    sum(count(*)) OVER (PARTITION BY genre ORDER BY half_points)
        / sum(count(*)) OVER (PARTITION BY genre) AS cumulative_share
FROM genre_films
WHERE rating_score BETWEEN 0 AND 10
GROUP BY genre, half_points

SELECT
    floor(year / 10)::BIGINT * 10 AS decade,
    count(*) AS movie_count,
    min(movie_id) AS min_movie_id,
    max(movie_id) AS max_movie_id,
    sum(rating_count)::BIGINT AS total_rating_count,
    avg(rating_score) AS avg_rating
FROM cleaned
GROUP BY decade

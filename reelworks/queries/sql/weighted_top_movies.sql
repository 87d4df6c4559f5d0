WITH rated AS (
    SELECT * FROM films WHERE rating_score BETWEEN 0 AND 10 AND rating_count > 0
), prior AS (
    SELECT avg(rating_score) AS score, quantile_disc(rating_count, 0.5)::DOUBLE AS votes FROM rated
), weighted AS (
    SELECT
        movie_id, title, rating_score, rating_count,
        (rating_count * rating_score + votes * score) / (rating_count + votes) AS weighted_score
    FROM rated, prior
)
SELECT row_number() OVER (ORDER BY weighted_score DESC, movie_id)::INTEGER AS rank, *
FROM weighted
QUALIFY rank <= 100

WITH ranked AS (
    SELECT
        genre,
        rank() OVER (PARTITION BY genre ORDER BY rating_score)
            + (count(*) OVER (PARTITION BY genre, rating_score) - 1) / 2 AS by_score,
        rank() OVER (PARTITION BY genre ORDER BY rating_count)
            + (count(*) OVER (PARTITION BY genre, rating_count) - 1) / 2 AS by_raters
    FROM genre_films
    WHERE rating_count IS NOT NULL
)
SELECT genre, count(*) AS movie_count, nullif(corr(by_score, by_raters), 'nan'::DOUBLE) AS rank_correlation
FROM ranked
GROUP BY genre
HAVING count(*) >= 20

WITH means AS (
    SELECT decade, string_split(genres, '/')[1] AS genre, rating_score,
        avg(rating_score) OVER (PARTITION BY decade) AS decade_rating
    FROM films
)
SELECT
    decade,
    genre,
    count(*) AS movie_count,
    avg(rating_score) AS avg_rating,
    avg_rating - max(decade_rating) AS margin
FROM means
WHERE genre <> ''
GROUP BY decade, genre
HAVING movie_count >= 5 AND round(margin, 8) > 0

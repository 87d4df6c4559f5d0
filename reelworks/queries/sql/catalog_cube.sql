WITH entries AS (
    SELECT movie_id, rating_score, country, genre, decade
    FROM films
    LEFT JOIN (SELECT movie_id, unnest(country_labels) AS country FROM films) USING (movie_id)
    LEFT JOIN (SELECT movie_id, unnest(genre_labels) AS genre FROM films) USING (movie_id)
), members AS (
    SELECT DISTINCT movie_id, rating_score, country, genre, decade
    FROM entries
    GROUP BY movie_id, rating_score, CUBE (country, genre, decade)
)
SELECT country, genre, decade, count(*) AS movie_count, avg(rating_score) AS avg_rating
FROM members
GROUP BY country, genre, decade

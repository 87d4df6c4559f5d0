WITH pairs AS (
    SELECT unnest(country_labels) AS country, genre, movie_id, rating_score FROM genre_films
), by_country AS (
    SELECT country, count(DISTINCT movie_id) AS country_films FROM pairs GROUP BY country
), by_genre AS (
    SELECT genre, count(DISTINCT movie_id) / (SELECT count(DISTINCT movie_id) FROM pairs) AS genre_share
    FROM pairs
    GROUP BY genre
)
SELECT
    country,
    genre,
    count(*) AS movie_count,
    avg(rating_score) AS avg_rating,
    count(*) / country_films AS country_share,
    count(*) / country_films / genre_share AS lift,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, genre)::INTEGER AS rank
FROM pairs JOIN by_country USING (country) JOIN by_genre USING (genre)
GROUP BY country, genre, country_films, genre_share
HAVING count(*) >= 20

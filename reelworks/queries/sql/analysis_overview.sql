SELECT movie_id, title, year, rating_score, rating_count, genres, countries, count(*) OVER () AS film_count
FROM films
ORDER BY movie_id
LIMIT 5

SELECT title, year, rating_score, rating_count, genres, countries
FROM films
WHERE rating_count IS NOT NULL
ORDER BY rating_count DESC, movie_id
LIMIT 10

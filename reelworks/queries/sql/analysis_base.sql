SELECT
    movie_id, title, original_title, year, rating_score, rating_count, collect_count, genres, countries,
    directors, summary
FROM films

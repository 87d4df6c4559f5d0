SELECT
    director,
    count(*) AS movie_count,
    avg(rating_score) AS avg_rating,
    coalesce(sum(rating_count), 0)::BIGINT AS total_rating_count,
    min(year) AS first_year,
    max(year) AS last_year,
    first(movie_id ORDER BY rating_score DESC, rating_count DESC NULLS LAST, movie_id) AS best_movie_id
FROM (SELECT unnest(list_distinct(string_split(directors, '/'))) AS director, * FROM films)
WHERE director <> ''
GROUP BY director

WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, token) AS token_films
    FROM (
        SELECT 'genres' AS column_name, unnest(genre_labels) AS token, movie_id, rating_score FROM films
        UNION ALL
        SELECT 'countries', unnest(country_labels), movie_id, rating_score FROM films
    )
)
SELECT
    column_name,
    a.token AS token_a,
    b.token AS token_b,
    count(*) AS movie_count,
    avg(a.rating_score) AS avg_rating,
    count(*) / (a.token_films + b.token_films - count(*)) AS overlap
FROM labelled AS a JOIN labelled AS b USING (column_name, movie_id)
WHERE a.token < b.token
GROUP BY column_name, a.token, b.token, a.token_films, b.token_films

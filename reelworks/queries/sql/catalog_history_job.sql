WITH records AS (
    SELECT movie_id, rating_score, rating_count, genres, delivered_on, fetched_at, update_id FROM typed_updates
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
    UNION ALL
    SELECT movie_id, rating_score, rating_count, genres, '-infinity'::DATE, NULL, NULL FROM usable
), catalogues AS (
    SELECT as_of, rating_score, rating_count, genres
    FROM (SELECT DISTINCT delivered_on AS as_of FROM movie_updates) JOIN records ON delivered_on <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, movie_id ORDER BY fetched_at DESC NULLS LAST, update_id DESC NULLS LAST
    ) = 1
)
SELECT as_of, genre, count(*) AS movie_count, avg(rating_score) AS avg_rating, avg(rating_count) AS avg_rating_count
FROM (SELECT unnest(string_split(genres, '/')) AS genre, * FROM catalogues WHERE NOT isnan(rating_score))
GROUP BY as_of, genre

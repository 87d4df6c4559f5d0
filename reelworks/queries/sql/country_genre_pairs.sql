SELECT
    country,
    genre,
    count(*) AS movie_count,
    coalesce(round(TRY_CAST(avg(rating_score) AS DECIMAL(38, 8)), 2)::DOUBLE, avg(rating_score)) AS avg_rating
FROM (
    SELECT unnest(string_split(genres, '/')) AS genre, *
    FROM (SELECT unnest(string_split(countries, '/')) AS country, * FROM films)
)
WHERE country <> '' AND genre <> ''
GROUP BY country, genre
HAVING count(*) >= 20

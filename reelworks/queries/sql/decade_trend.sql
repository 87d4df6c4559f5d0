SELECT
    decade,
    count(*) AS movie_count,
    coalesce(round(TRY_CAST(avg(rating_score) AS DECIMAL(38, 8)), 2)::DOUBLE, avg(rating_score)) AS avg_rating,
    coalesce(round(TRY_CAST(avg(rating_count) AS DECIMAL(38, 8)), 0)::DOUBLE, avg(rating_count)) AS avg_rating_count
FROM films
GROUP BY decade
ORDER BY decade

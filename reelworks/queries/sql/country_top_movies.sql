SELECT
    title, year, rating_score, rating_count, country,
    row_number() OVER (
        PARTITION BY country ORDER BY rating_score DESC, rating_count DESC NULLS LAST, movie_id
    )::INTEGER AS rank
FROM (SELECT unnest(string_split(countries, '/')) AS country, * FROM films)
WHERE country <> ''
QUALIFY rank <= 3
ORDER BY country, rank

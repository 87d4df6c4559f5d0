WITH file_films AS (
    SELECT *, floor(year / 10)::BIGINT * 10 AS decade FROM typed_files
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
        AND NOT isnan(rating_score) AND genres IS NOT NULL AND countries IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id, record_no) = 1
), by_genre AS (
    SELECT
        genre,
        count(*) AS movie_count,
        coalesce(round(TRY_CAST(avg(rating_score) AS DECIMAL(38, 8)), 2)::DOUBLE, avg(rating_score)) AS avg_rating,
        coalesce(round(TRY_CAST(avg(rating_count) AS DECIMAL(38, 8)), 0)::DOUBLE, avg(rating_count)) AS avg_rating_count
    FROM (SELECT unnest(string_split(genres, '/')) AS genre, * FROM file_films WHERE genres <> '')
    GROUP BY genre
    ORDER BY movie_count DESC, genre
    LIMIT 10
), by_decade AS (
    SELECT
        decade,
        count(*) AS movie_count,
        coalesce(round(TRY_CAST(avg(rating_score) AS DECIMAL(38, 8)), 2)::DOUBLE, avg(rating_score)) AS avg_rating,
        coalesce(round(TRY_CAST(avg(rating_count) AS DECIMAL(38, 8)), 0)::DOUBLE, avg(rating_count)) AS avg_rating_count
    FROM file_films
    GROUP BY decade
    ORDER BY decade
), by_country AS (
    SELECT
        title, year, rating_score, rating_count, country,
        row_number() OVER (
            PARTITION BY country ORDER BY rating_score DESC, rating_count DESC NULLS LAST, movie_id
        )::INTEGER AS rank
    FROM (SELECT unnest(string_split(countries, '/')) AS country, * FROM file_films)
    WHERE country <> ''
    QUALIFY rank <= 3
    ORDER BY country, rank
), by_pair AS (
    SELECT
        country,
        genre,
        count(*) AS movie_count,
        coalesce(round(TRY_CAST(avg(rating_score) AS DECIMAL(38, 8)), 2)::DOUBLE, avg(rating_score)) AS avg_rating
    FROM (
        SELECT unnest(string_split(genres, '/')) AS genre, *
        FROM (SELECT unnest(string_split(countries, '/')) AS country, * FROM file_films)
    )
    WHERE country <> '' AND genre <> ''
    GROUP BY country, genre
    HAVING count(*) >= 20
    ORDER BY movie_count DESC, avg_rating DESC, country, genre
    LIMIT 20
), reports AS (
    SELECT 'overview' AS report, 1 AS position, count(*) AS movie_count FROM file_films
    UNION ALL BY NAME
    SELECT 'genre_stats' AS report, row_number() OVER (ORDER BY movie_count DESC, genre) AS position, * FROM by_genre
    UNION ALL BY NAME
    SELECT
        'most_rated' AS report, row_number() OVER (ORDER BY rating_count DESC, movie_id) AS position,
        title, year, rating_score, rating_count, genres, countries
    FROM file_films WHERE rating_count IS NOT NULL QUALIFY position <= 10
    UNION ALL BY NAME
    SELECT 'decade_trend' AS report, row_number() OVER (ORDER BY decade) AS position, * FROM by_decade
    UNION ALL BY NAME
    SELECT 'country_top_movies' AS report, row_number() OVER (ORDER BY country, rank) AS position, * FROM by_country
    UNION ALL BY NAME
    SELECT
        'country_genre_stats' AS report,
        row_number() OVER (ORDER BY movie_count DESC, avg_rating DESC, country, genre) AS position, *
    FROM by_pair
)
SELECT
    report, position::INTEGER AS position, genre, country, decade, title, year, rating_score, rating_count,
    genres, countries, rank, movie_count, avg_rating, avg_rating_count
FROM reports

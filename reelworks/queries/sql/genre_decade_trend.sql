SELECT
    genre,
    decade,
    count(*) AS movie_count,
    avg(rating_score) AS avg_rating,
    count(*) / (SELECT count(*) FROM films WHERE films.decade = own.decade) AS decade_share,
    (
        SELECT count(*) FROM genre_films AS earlier WHERE earlier.genre = own.genre AND earlier.decade = own.decade - 10
    ) AS previous_count
FROM genre_films AS own
GROUP BY genre, decade

WITH film_words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS word_films
    FROM (
        SELECT genre_labels, unnest(list_distinct(regexp_extract_all(summary, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS word
        FROM films
    )
), shares AS (
    SELECT genre, word, count(*) AS movie_count, count(*) / word_films AS genre_share
    FROM (SELECT unnest(genre_labels) AS genre, word, word_films FROM film_words)
    GROUP BY genre, word, word_films
    HAVING count(*) >= 20
)
SELECT
    genre,
    row_number() OVER (PARTITION BY genre ORDER BY genre_share DESC, movie_count DESC, word)::INTEGER AS rank,
    word,
    movie_count,
    genre_share
FROM shares
QUALIFY rank <= 10

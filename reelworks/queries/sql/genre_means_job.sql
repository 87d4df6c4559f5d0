WITH file_films AS (
    SELECT * FROM typed_files
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
        AND NOT isnan(rating_score) AND genres IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id, record_no) = 1
)
SELECT genre, count(*) AS movie_count, avg(rating_score) AS avg_rating, avg(rating_count) AS avg_rating_count
FROM (SELECT unnest(string_split(genres, '/')) AS genre, * FROM file_films)
GROUP BY genre
ORDER BY movie_count DESC, genre
LIMIT 10

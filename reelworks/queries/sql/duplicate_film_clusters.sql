WITH RECURSIVE links AS (
    SELECT a.movie_id AS a, b.movie_id AS b
    FROM usable AS a JOIN usable AS b ON a.year = b.year AND a.title = b.title
    WHERE trim(a.title, ' ') <> ''
    UNION
    SELECT a.movie_id, b.movie_id
    FROM usable AS a JOIN usable AS b ON a.year = b.year AND a.original_title = b.original_title
    WHERE trim(a.original_title, ' ') <> ''
), reached (movie_id, other) AS (
    SELECT movie_id, movie_id FROM usable
    UNION
    SELECT movie_id, b FROM reached JOIN links ON other = a
)
SELECT movie_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY movie_id

-- The export with its numbers read leniently.
SELECT
    * EXCLUDE (movie_id, year, rating_score, rating_count, collect_count),
    TRY_CAST(regexp_replace(
        regexp_extract(
            COLUMNS('^(movie_id|year|rating_count|collect_count)$'),
            '^[\x00-\x20]*([+-]?(?:[0-9]+\.?|[0-9]*\.[0-9]*))[\x00-\x20]*$', 1),
        '^([+-]?)([0-9]*)\.[0-9]*$', '\10\2') AS INTEGER) AS '\0',
    TRY_CAST(regexp_replace(
        regexp_extract(
            lower(rating_score),
            '^[\x00-\x20]*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?[df]?|inf|infinity)|nan)[\x00-\x20]*$', 1),
        '([0-9.])[df]$', '\1') AS DOUBLE) AS rating_score
FROM movies_raw

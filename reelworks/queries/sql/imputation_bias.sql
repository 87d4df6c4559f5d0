SELECT
    genre,
    count(*) AS movie_count,
    count(*) - count(score) AS filled_count,
    avg(score) AS avg_observed,
    avg(coalesce(score, (SELECT rating_score_mean FROM fills))) AS avg_filled
FROM (
    SELECT
        unnest(list_distinct(string_split(coalesce(genres, '未知'), '/'))) AS genre,
        CASE WHEN NOT isnan(rating_score) THEN rating_score END AS score
    FROM usable
)
WHERE genre <> ''
GROUP BY genre

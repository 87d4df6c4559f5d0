WITH scored AS (
    SELECT *, CASE WHEN NOT isnan(rating_score) THEN rating_score END AS own FROM usable
), means AS (
    SELECT
        movie_id,
        own,
        CASE WHEN genres IS NOT NULL
            THEN avg(own) OVER (PARTITION BY floor(year / 10), string_split(genres, '/')[1])
        END AS of_group,
        avg(own) OVER () AS overall
    FROM scored
)
SELECT
    movie_id,
    coalesce(own, of_group, overall, 0) AS rating_score,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN of_group IS NOT NULL THEN 'group' ELSE 'overall' END AS score_source
FROM means

SELECT
    movie_id, title, original_title, year, rating_score, rating_count, collect_count, genres, countries,
    directors, summary,
    CASE WHEN movie_id IN (SELECT movie_id FROM usable) THEN 'updated' ELSE 'inserted' END AS origin, update_id
FROM latest_updates
UNION ALL
SELECT
    movie_id, title, original_title, year, rating_score, rating_count, collect_count, genres, countries,
    directors, summary, 'kept', NULL
FROM usable
WHERE movie_id NOT IN (SELECT movie_id FROM latest_updates)

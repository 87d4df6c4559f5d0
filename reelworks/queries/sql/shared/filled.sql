-- Every record with its gaps filled.
SELECT
    src_order,
    movie_id,
    title,
    coalesce(original_title, '未知') AS original_title,
    year,
    CASE WHEN NOT isnan(rating_score) THEN rating_score ELSE (SELECT rating_score_mean FROM fills) END AS rating_score,
    coalesce(rating_count, (SELECT rating_count_median FROM fills)) AS rating_count,
    coalesce(collect_count, (SELECT collect_count_median FROM fills)) AS collect_count,
    coalesce(genres, '未知') AS genres,
    coalesce(countries, '未知') AS countries,
    coalesce(directors, '未知') AS directors,
    coalesce(summary, '暂无简介') AS summary
FROM typed

WITH file_fills AS (
    SELECT
        coalesce(avg(rating_score) FILTER (WHERE NOT isnan(rating_score)), 0) AS rating_score_mean,
        coalesce(quantile_disc(rating_count, 0.5), 0) AS rating_count_median,
        coalesce(quantile_disc(collect_count, 0.5), 0) AS collect_count_median
    FROM typed_files
)
SELECT
    movie_id,
    title,
    coalesce(original_title, '未知') AS original_title,
    year,
    CASE WHEN NOT isnan(rating_score) THEN rating_score ELSE (SELECT rating_score_mean FROM file_fills) END
        AS rating_score,
    coalesce(rating_count, (SELECT rating_count_median FROM file_fills)) AS rating_count,
    coalesce(collect_count, (SELECT collect_count_median FROM file_fills)) AS collect_count,
    coalesce(genres, '未知') AS genres,
    coalesce(countries, '未知') AS countries,
    coalesce(directors, '未知') AS directors,
    coalesce(summary, '暂无简介') AS summary
FROM typed_files
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id, record_no) = 1

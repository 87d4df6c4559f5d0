-- The values that fill gaps, over all records.
SELECT
    coalesce(avg(rating_score) FILTER (WHERE NOT isnan(rating_score)), 0) AS rating_score_mean,
    coalesce(quantile_disc(rating_count, 0.5), 0) AS rating_count_median,
    coalesce(quantile_disc(collect_count, 0.5), 0) AS collect_count_median
FROM typed

SELECT column_name, raw_text, count(*) AS row_count, min(src_order) AS first_src_order
FROM (SELECT src_order, movie_id, year, rating_score, rating_count, collect_count FROM movies_raw)
UNPIVOT (raw_text FOR column_name IN (movie_id, year, rating_score, rating_count, collect_count))
JOIN cells USING (src_order, column_name)
WHERE cell IS NULL
GROUP BY column_name, raw_text

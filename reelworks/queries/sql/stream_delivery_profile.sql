SELECT
    delivered_on,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (WHERE cell IS NULL OR (column_name = 'rating_score' AND cell = 'nan')) AS missing_count,
    round((100 * missing_count / row_count)::DECIMAL(38, 8), 2)::DOUBLE AS missing_pct
FROM (
    SELECT delivered_on, CAST(COLUMNS(* EXCLUDE (update_id, delivered_on, fetched_at)) AS VARCHAR) FROM typed_updates
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_on))))
GROUP BY delivered_on, column_name

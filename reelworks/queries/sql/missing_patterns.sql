SELECT pattern, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (WHERE is_missing), '') AS pattern
    FROM cells
    GROUP BY src_order
)
GROUP BY pattern

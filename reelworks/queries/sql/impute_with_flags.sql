SELECT filled.*, coalesce(gaps.names, '') AS filled_columns
FROM filled
LEFT JOIN (
    SELECT src_order, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM cells
    WHERE is_missing AND column_name NOT IN ('movie_id', 'title', 'year')
    GROUP BY src_order
) AS gaps USING (src_order)

SELECT
    column_name,
    data_type,
    missing_count,
    round(TRY_CAST(100 * missing_count / nullif(row_count, 0) AS DECIMAL(38, 8)), 2)::DOUBLE AS missing_pct
FROM (
    SELECT column_name, data_type, count(*) FILTER (WHERE is_missing) AS missing_count, count(src_order) AS row_count
    FROM (
        VALUES ('movie_id', 'int'), ('title', 'string'), ('original_title', 'string'), ('year', 'int'),
            ('rating_score', 'double'), ('rating_count', 'int'), ('collect_count', 'int'), ('genres', 'string'),
            ('countries', 'string'), ('directors', 'string'), ('summary', 'string')
    ) AS layout (column_name, data_type)
    LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)

WITH file_fills AS (
    SELECT
        coalesce(avg(rating_score) FILTER (WHERE NOT isnan(rating_score)), 0) AS score,
        coalesce(quantile_disc(rating_count, 0.5), 0) AS raters,
        coalesce(quantile_disc(collect_count, 0.5), 0) AS collectors
    FROM typed_files
), staged AS (
    SELECT 'before' AS stage, * FROM typed_files
    UNION ALL BY NAME
    SELECT
        'after' AS stage, file_id, record_no, movie_id, title, year,
        coalesce(COLUMNS('^(original_title|genres|countries|directors|summary)$'), 'filled') AS '\0',
        CASE WHEN NOT isnan(rating_score) THEN rating_score ELSE score END AS rating_score,
        coalesce(rating_count, raters) AS rating_count,
        coalesce(collect_count, collectors) AS collect_count
    FROM typed_files, file_fills
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id, record_no) = 1
), known (column_name, data_type) AS (
    VALUES ('movie_id', 'int'), ('title', 'string'), ('original_title', 'string'), ('year', 'int'),
        ('rating_score', 'double'), ('rating_count', 'int'), ('collect_count', 'int'), ('genres', 'string'),
        ('countries', 'string'), ('directors', 'string'), ('summary', 'string')
), further AS (
    SELECT DISTINCT column_name, 'string' AS data_type
    FROM (SELECT unnest(header) AS column_name FROM file_fields WHERE record_no = 0) ANTI JOIN known USING (column_name)
), entries AS (
    SELECT stage, column_name, cell, true AS is_row
    FROM (SELECT stage, CAST(COLUMNS(* EXCLUDE (stage, file_id, record_no)) AS VARCHAR) FROM staged)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
    UNION ALL
    SELECT stage, column_name, nullif(fields[list_position(header, column_name)], ''), true
    FROM staged JOIN file_fields USING (file_id, record_no), further
), measured AS (
    SELECT
        *,
        column_name IN ('year', 'rating_score', 'rating_count', 'collect_count') AS is_measure,
        CASE WHEN is_measure THEN TRY_CAST(cell AS DOUBLE) END AS value
    FROM (SELECT unnest(['before', 'after']) AS stage, * FROM (FROM known UNION ALL FROM further))
    LEFT JOIN entries USING (stage, column_name)
)
SELECT
    stage,
    column_name,
    data_type,
    count(is_row) AS row_count,
    count(is_row) FILTER (WHERE cell IS NULL OR isnan(value)) AS missing_count,
    round(TRY_CAST(100 * missing_count / nullif(row_count, 0) AS DECIMAL(38, 8)), 2)::DOUBLE AS missing_pct,
    CASE WHEN is_measure THEN count(value) END AS n,
    avg(value) AS mean,
    CASE WHEN count(value) > 1 AND NOT bool_and(isfinite(value)) THEN 'nan'::DOUBLE
        ELSE stddev_samp(value) FILTER (WHERE isfinite(value))
    END AS stddev,
    min(value) AS min,
    max(value) AS max
FROM measured
GROUP BY stage, column_name, data_type, is_measure

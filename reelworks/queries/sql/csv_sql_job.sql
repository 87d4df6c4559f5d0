WITH kept AS (
    SELECT file_id, record_no, year FROM typed_files
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
        AND NOT isnan(rating_score) AND genres IS NOT NULL AND countries IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id, record_no) = 1
), timed AS (
    SELECT
        year,
        TRY_CAST(regexp_replace(
            regexp_extract(
                fields[list_position(header, 'runtime')],
                '^[\x00-\x20]*([+-]?(?:[0-9]+\.?|[0-9]*\.[0-9]*))[\x00-\x20]*$', 1),
            '^([+-]?)([0-9]*)\.[0-9]*$', '\10\2') AS INTEGER) AS runtime
    FROM kept JOIN file_fields USING (file_id, record_no)
)
SELECT
    floor(year / 10)::BIGINT * 10 AS decade,
    count(*) AS movie_count,
    count(runtime) AS runtime_count,
    avg(runtime) AS avg_runtime
FROM timed
GROUP BY ALL

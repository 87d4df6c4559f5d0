WITH known AS (
    SELECT [
        'movie_id', 'title', 'original_title', 'year', 'rating_score', 'rating_count', 'collect_count',
        'genres', 'countries', 'directors', 'summary'
    ] AS names
), counted AS (
    SELECT
        file_id,
        count(*) FILTER (WHERE record_no > 0) AS record_count,
        count(*) FILTER (WHERE len(fields) < len(header)) AS short_records,
        count(*) FILTER (WHERE len(fields) > len(header)) AS long_records,
        coalesce(any_value(header), []) AS header
    FROM movie_files LEFT JOIN file_fields USING (file_id)
    GROUP BY file_id
)
SELECT
    counted.* EXCLUDE (header),
    coalesce(array_to_string(list_sort(list_filter(names, lambda name: name NOT IN header)), ','), '')
        AS absent_columns,
    coalesce(array_to_string(list_sort(list_filter(header, lambda name: name NOT IN names)), ','), '')
        AS unknown_columns
FROM counted, known

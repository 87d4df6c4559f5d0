-- The data records of the CSV files, bound by each file's header.
SELECT
    file_id,
    record_no::BIGINT AS record_no,
    nullif(fields[list_position(header, 'movie_id')], '') AS movie_id,
    nullif(fields[list_position(header, 'title')], '') AS title,
    nullif(fields[list_position(header, 'original_title')], '') AS original_title,
    nullif(fields[list_position(header, 'year')], '') AS year,
    nullif(fields[list_position(header, 'rating_score')], '') AS rating_score,
    nullif(fields[list_position(header, 'rating_count')], '') AS rating_count,
    nullif(fields[list_position(header, 'collect_count')], '') AS collect_count,
    nullif(fields[list_position(header, 'genres')], '') AS genres,
    nullif(fields[list_position(header, 'countries')], '') AS countries,
    nullif(fields[list_position(header, 'directors')], '') AS directors,
    nullif(fields[list_position(header, 'summary')], '') AS summary
FROM file_fields
WHERE record_no > 0

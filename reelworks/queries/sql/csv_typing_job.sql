WITH field_values AS (
    SELECT header[place] AS column_name, CASE WHEN fields <> header THEN nullif(fields[place], '') END AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM file_fields)
), judged AS (
    SELECT
        column_name,
        value,
        regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare,
        regexp_full_match(bare, '[+-]?[0-9]+') AND TRY_CAST(bare AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(lower(bare), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|inf|infinity)|nan') AS is_number,
        regexp_full_match(bare, '[+-]?([0-9]+|[0-9]*\.[0-9]*)')
            AND TRY_CAST(regexp_replace(bare, '^([+-]?)([0-9]*).*', '\10\2') AS INTEGER) IS NOT NULL AS fits_int
    FROM field_values
)
SELECT
    column_name,
    count(*) FILTER (WHERE is_integer) AS integer_count,
    count(*) FILTER (WHERE is_number AND NOT is_integer) AS decimal_count,
    count(*) FILTER (WHERE NOT is_number) AS text_count,
    CASE
        WHEN text_count > 0 OR count(value) = 0 THEN 'string'
        WHEN decimal_count > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type,
    CASE
        WHEN column_name IN ('movie_id', 'year', 'rating_count', 'collect_count') THEN 'int'
        WHEN column_name = 'rating_score' THEN 'double'
        WHEN column_name IN ('title', 'original_title', 'genres', 'countries', 'directors', 'summary') THEN 'string'
        ELSE inferred_type
    END AS stored_type,
    CASE stored_type
        WHEN 'int' THEN count(*) FILTER (WHERE fits_int)
        WHEN 'double' THEN count(*) FILTER (WHERE is_number)
        ELSE count(value)
    END AS stored_count
FROM judged
GROUP BY column_name

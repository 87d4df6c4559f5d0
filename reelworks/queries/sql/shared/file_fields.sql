-- Every record of every CSV file as a list of fields, beside the file's header, which is record 0.
SELECT file_id, record_no, fields, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header
FROM (
    SELECT
        file_id,
        record_no,
        list_transform(
            regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
        FROM (
            SELECT
                file_id,
                regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM movie_files
        )
    )
)

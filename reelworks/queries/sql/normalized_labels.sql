WITH entries AS (
    SELECT
        movie_id,
        column_name,
        regexp_replace(usual_token, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS label,
        min(position) AS position
    FROM list_entries JOIN spellings USING (column_name, token)
    GROUP BY ALL
)
SELECT
    movie_id,
    string_agg(label, '/' ORDER BY position) FILTER (WHERE column_name = 'genres') AS genres,
    string_agg(label, '/' ORDER BY position) FILTER (WHERE column_name = 'countries') AS countries
FROM usable LEFT JOIN entries USING (movie_id)
GROUP BY movie_id

-- Each spelling of a genre or country, with the most frequent spelling of the same label.
SELECT
    column_name,
    token,
    token_count,
    first(token) OVER (PARTITION BY column_name, plain ORDER BY token_count DESC, token) AS usual_token
FROM (
    SELECT
        column_name,
        token,
        count(*) AS token_count,
        lower(regexp_replace(token, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS plain
    FROM list_entries
    GROUP BY column_name, token
)
WHERE plain <> ''

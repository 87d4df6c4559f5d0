WITH pings AS (
    SELECT
        *,
        count(*) FILTER (WHERE store_error IS NULL) OVER serving AS successes,
        lead(received_at) OVER serving AS next_at,
        row_number() OVER serving AS place
    FROM requests
    WHERE url_path = '/api/ping' AND received_at IS NOT NULL
    WINDOW serving AS (ORDER BY received_at, request_id)
)
SELECT
    first(request_id ORDER BY place) AS first_request_id,
    min(received_at) AS started_at,
    max(received_at) AS last_failed_at,
    count(*) AS failed_count,
    last(next_at ORDER BY place) AS recovered_at
FROM pings
WHERE store_error IS NOT NULL
GROUP BY successes

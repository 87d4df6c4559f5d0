SELECT count(*) AS ping_count FROM requests WHERE url_path = '/api/ping' AND store_error IS NULL

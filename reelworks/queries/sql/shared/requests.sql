-- Each request once.
SELECT DISTINCT * FROM ping_requests

SELECT user_id, event_type, count(*) AS event_count FROM events GROUP BY ALL

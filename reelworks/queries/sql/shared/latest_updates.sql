-- Each film's latest fetch with an id, a title and a year.
SELECT * FROM typed_updates
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1

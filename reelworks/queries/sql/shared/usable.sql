-- Each film's first record with an id, a title and a year.
SELECT * FROM typed
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_order) = 1

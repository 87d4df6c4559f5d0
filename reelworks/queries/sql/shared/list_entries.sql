-- One row per entry of each usable film's genres and countries.
SELECT movie_id, column_name, generate_subscripts(tokens, 1)::INTEGER AS position, unnest(tokens) AS token
FROM (
    SELECT movie_id, 'genres' AS column_name, string_split(genres, '/') AS tokens FROM usable
    UNION ALL
    SELECT movie_id, 'countries', string_split(countries, '/') FROM usable
)

SELECT * REPLACE (
    nullif(title, '') AS title,
    nullif(original_title, '') AS original_title,
    nullif(genres, '') AS genres,
    nullif(countries, '') AS countries,
    nullif(directors, '') AS directors,
    nullif(summary, '') AS summary
)
FROM cleaned

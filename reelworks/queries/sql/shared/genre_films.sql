-- One row per film and genre label.
SELECT unnest(genre_labels) AS genre, * FROM films

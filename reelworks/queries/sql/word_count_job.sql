SELECT * FROM word_counts ORDER BY word

SELECT * FROM word_counts

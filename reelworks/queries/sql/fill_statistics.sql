SELECT * FROM fills

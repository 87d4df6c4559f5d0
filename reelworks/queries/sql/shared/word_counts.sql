-- The count of every word in the text lines.
SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(line_text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM text_lines)
GROUP BY word

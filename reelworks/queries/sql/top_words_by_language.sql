SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INTEGER AS rank,
    word,
    count(*) AS word_count,
    count(DISTINCT doc_id) AS doc_count
FROM (SELECT lang, doc_id, unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM documents)
GROUP BY lang, word
QUALIFY rank <= 20

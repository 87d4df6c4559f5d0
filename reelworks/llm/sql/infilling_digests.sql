WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256(concat('1:', doc_id)), i, 8))::BIGINT) AS h
    FROM documents
), planned AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM hashed
), parts AS (
    SELECT *, '<P>' || substr(text, 1, a) AS p, '<M>' || substr(text, a + 1, b - a) AS m,
           '<S>' || substr(text, b + 1) AS s
    FROM planned
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN a END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts

WITH drawn AS (
    SELECT
        doc_id, coalesce(text, '') AS body, length(body) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 1 + 8 * number, 8))::BIGINT FOR number IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT
        *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        '<P>' || substr(body, 1, low) AS prefix,
        '<M>' || substr(body, low + 1, high - low) AS middle,
        '<S>' || substr(body, high + 1) AS suffix,
        CASE
            WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT
    doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars, if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle ELSE body END)
        AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut

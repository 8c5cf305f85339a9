WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS parts
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(parts) AS n_words, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM words
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + len(item.phrase))) AS place
    FROM windows doc JOIN windows item ON doc.word = item.word AND doc.phrase[:len(item.phrase)] = item.phrase
    WHERE NOT doc.is_item AND item.is_item AND item.place <= greatest(item.n_words - 9, 1)
)
SELECT id AS doc_id, any_value(len(parts)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id

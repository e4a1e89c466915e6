-- Every window of every item is compared with every position of every document.
WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        row_number() OVER (ORDER BY is_item, id, text) AS line
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
positions AS (
    SELECT is_item, id, line, start, words[start:start + 9] AS ahead, len(words) AS n_words
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts)
),
windows AS (
    SELECT id::VARCHAR AS item_id, ahead AS phrase
    FROM positions
    WHERE is_item AND len(ahead) = least(n_words, 10)
),
hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT line, item_id, unnest(range(start, start + len(phrase))) AS word
        FROM positions
        JOIN windows ON ahead[1] = phrase[1] AND ahead[1:len(phrase)] = phrase
        WHERE NOT is_item
    )
    GROUP BY line
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (line)
WHERE NOT is_item

WITH texts AS (
    SELECT 'document' AS kind, CAST(doc_id AS VARCHAR) AS id, text FROM documents
    UNION ALL
    SELECT 'item', CAST(item_id AS VARCHAR), text FROM benchmark
),
split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS width,
        array_to_string(words[start:start + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM split WHERE kind = 'item')
    WHERE len(words) > 0
),
phrases AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows)
    WHERE kind = 'document'
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY id
)
SELECT
    CAST(id AS BIGINT) AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'

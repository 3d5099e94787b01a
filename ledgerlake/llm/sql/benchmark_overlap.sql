WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND width > 0
),
windows AS (
    SELECT doc_id, item_id, width, unnest(
        [{'place': i, 'phrase': words[i:i + width - 1]} FOR i IN range(1, len(words) - width + 2)],
        max_depth := 2
    )
    FROM split
    JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
occurrences AS (
    SELECT doc.doc_id, item.item_id, doc.width, doc.place, doc.place - item.place AS shift
    FROM windows AS doc
    JOIN windows AS item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
),
hits AS (
    SELECT
        doc_id,
        len(list_distinct(flatten(list(range(place, place + width))))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS items
    FROM occurrences
    GROUP BY doc_id
),
matches AS (
    SELECT doc_id, max(place + width) - min(place) AS length
    FROM (
        SELECT *, place - rank() OVER (PARTITION BY doc_id, item_id, shift ORDER BY place) AS run
        FROM occurrences
    )
    GROUP BY doc_id, item_id, shift, run
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM split
LEFT JOIN hits USING (doc_id)
LEFT JOIN (SELECT doc_id, max(length) AS longest FROM matches GROUP BY doc_id) USING (doc_id)
WHERE doc_id IS NOT NULL

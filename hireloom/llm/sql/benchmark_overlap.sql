WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (phrase)
), counted AS (
    SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256
    FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
    GROUP BY id, n_words
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted

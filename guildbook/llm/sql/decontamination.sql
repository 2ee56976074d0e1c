-- The words of each document that lie inside a 13-word window of a benchmark item.
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id::VARCHAR AS item, size, unnest([
        array_to_string(words[i:i + size - 1], ' ')
        FOR i IN generate_series(1, len(words) - size + 1)
    ]) AS passage
    FROM (SELECT *, least(len(words), 13) AS size FROM worded WHERE item_id IS NOT NULL)
    WHERE size > 0
), passages AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS first_word, unnest([
        array_to_string(words[i:i + size - 1], ' ')
        FOR i IN generate_series(1, len(words) - size + 1)
    ]) AS passage
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + size)) AS word
    FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT *, array_to_string(onward[:size], ' ') AS phrase
    FROM (SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
          FROM (SELECT row, is_item, id, len(words) AS n_words, unnest(words) AS word,
                       generate_subscripts(words, 1) AS place FROM texts))
    JOIN sizes ON size <= len(onward)
), hits AS (
    SELECT d.row, i.id::TEXT AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows i USING (phrase)
    WHERE NOT d.is_item AND i.is_item AND i.size = least(i.n_words, 10)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
GROUP BY row, id, n_words

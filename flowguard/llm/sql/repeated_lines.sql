-- A line goes if it came before and has 50 characters or 8 copies in the corpus, or if it is in a
-- pair of lines that came before.
-- Ids are taken to be distinct here.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), paired AS (
    SELECT *, lead(line) OVER (PARTITION BY doc_id ORDER BY place) AS following
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), copies AS (
    SELECT doc_id, place,
           (length(line) >= 50 OR count(*) OVER (PARTITION BY line) >= 8)
               AND row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1 AS alone,
           following IS NOT NULL AND row_number() OVER (PARTITION BY line, following ORDER BY doc_id, place) > 1 AS in_pair
    FROM paired
), verdicts AS (
    SELECT doc_id, place,
           alone OR in_pair OR lag(in_pair, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS goes
    FROM copies
), edited AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (follows IS NOT TRUE), '') AS text,
           count(goes) AS n_lines, count(*) FILTER (goes) AS n_removed
    FROM (SELECT *, last_value(goes IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY place) AS follows
          FROM lines LEFT JOIN verdicts USING (doc_id, place))
    GROUP BY doc_id
)
SELECT doc_id, edited.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN edited USING (doc_id)

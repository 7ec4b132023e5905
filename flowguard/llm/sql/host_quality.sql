-- uses: document_measures
-- Sources are taken to be bare host names here.
WITH checked AS (
    SELECT *, nullif(lower(source), '') AS host,
           concat_ws(',', if(n_words < 50, 'too_short', NULL),
                     if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
                     if(4 * n_symbols > n_words, 'symbols', NULL),
                     if(10 * n_dup_lines > n_words, 'duplicate_lines', NULL),
                     if(word_chars BETWEEN 2 * n_words AND 15 * n_words, NULL, 'word_length')) AS failed_rules
    FROM document_measures
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failures
    FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS chance,
           (var_samp(failures / n) / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0) AS correlation,
           if(correlation IS NULL, 2, greatest(1 / greatest(correlation, 1 / 1001) - 1, 2)) AS strength,
           if(correlation IS NULL, 1, mean * strength) AS alpha
    FROM hosts
), verdicts AS (
    SELECT host, (failures + alpha) / (n + strength) AS rate,
           rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept, failed_rules, host,
       rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN verdicts USING (host)

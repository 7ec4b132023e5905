-- uses: parsed_feed
SELECT record_id, side, indicator_id, ip, category, confidence, "timestamp" AS flow_time
FROM (SELECT *, unnest(['src', 'dst']) AS side, unnest([src_ip, dst_ip]) AS ip FROM parsed_feed)
JOIN watchlist USING (ip)
WHERE "timestamp" >= valid_from AND (valid_to IS NULL OR "timestamp" < valid_to)
QUALIFY row_number() OVER (
    PARTITION BY record_id, side ORDER BY confidence DESC NULLS LAST, indicator_id) = 1

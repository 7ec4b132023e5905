-- uses: timed_flows
SELECT indicator_id, ip, category,
       count(*) AS flow_count,
       count(DISTINCT if(ip = src_ip, dst_ip, src_ip)) AS peers,
       sum(coalesce(bytes_sent, 0) + coalesce(bytes_received, 0))::BIGINT AS total_bytes,
       min("timestamp") AS first_at,
       max("timestamp") AS last_at
FROM (SELECT *, unnest(list_distinct([src_ip, dst_ip])) AS ip FROM timed_flows)
JOIN watchlist USING (ip)
WHERE "timestamp" >= valid_from AND (valid_to IS NULL OR "timestamp" < valid_to)
GROUP BY indicator_id, ip, category

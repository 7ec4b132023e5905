-- uses: ddos_unanswered_any_hour
WITH sources AS (
    SELECT DISTINCT dst_ip, hour_start, distinct_sources, src_ip
    FROM ddos_unanswered_any_hour JOIN timed_flows USING (dst_ip, hour_start)
    WHERE bytes_received = 0
)
SELECT a.dst_ip AS dst_ip_a, a.hour_start AS hour_start_a,
       b.dst_ip AS dst_ip_b, b.hour_start AS hour_start_b,
       count(*) AS shared_sources,
       count(*) / (a.distinct_sources + b.distinct_sources - count(*)) AS jaccard
FROM sources a
JOIN sources b ON a.src_ip = b.src_ip AND (a.hour_start, a.dst_ip) < (b.hour_start, b.dst_ip)
GROUP BY a.dst_ip, a.hour_start, a.distinct_sources, b.dst_ip, b.hour_start, b.distinct_sources
HAVING jaccard >= 0.1

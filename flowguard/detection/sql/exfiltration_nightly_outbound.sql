-- uses: timed_flows
SELECT flow_date AS night, src_ip, dst_ip,
       sum(bytes_sent)::BIGINT AS total_bytes_sent,
       avg(ratio_bytes) AS avg_ratio_bytes,
       count(*) AS total_connections,
       min("timestamp") AS first_at
FROM timed_flows
WHERE is_off_hours = 1 AND is_internal_src = 1
  AND NOT (dst_ip LIKE '192.168.%' OR dst_ip LIKE '10.0.%')
GROUP BY flow_date, src_ip, dst_ip
HAVING total_bytes_sent > 100000000 AND avg_ratio_bytes > 100

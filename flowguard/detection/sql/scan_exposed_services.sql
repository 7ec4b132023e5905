-- uses: timed_flows
SELECT dst_ip, dst_port,
       count(DISTINCT src_ip) AS scanners,
       count(*) AS answered_flows,
       min("timestamp") AS first_at,
       max("timestamp") AS last_at
FROM timed_flows
SEMI JOIN (SELECT src_ip, hour_start FROM timed_flows WHERE bytes_received = 0
           GROUP BY ALL HAVING count(DISTINCT dst_port) > 50) USING (src_ip, hour_start)
WHERE bytes_received > 0 AND dst_port IS NOT NULL
  AND (dst_ip LIKE '192.168.%' OR dst_ip LIKE '10.0.%')
GROUP BY dst_ip, dst_port

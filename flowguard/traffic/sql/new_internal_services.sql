SELECT dst_ip, protocol, dst_port,
       count(DISTINCT src_ip) AS clients,
       count(*) AS records,
       min(received_at) AS first_received_at
FROM flow_feed
ANTI JOIN (SELECT dst_ip, protocol, dst_port FROM flows WHERE bytes_received > 0)
    USING (dst_ip, protocol, dst_port)
WHERE bytes_received > 0 AND dst_port <= src_port AND protocol IS NOT NULL
  AND (dst_ip LIKE '192.168.%' OR dst_ip LIKE '10.0.%')
GROUP BY dst_ip, protocol, dst_port

SELECT src_ip, dst_ip,
       count(DISTINCT flow_id) AS flow_count,
       min(received_at) AS first_received_at,
       known.ip IS NULL AS new_to_all
FROM flow_feed
ANTI JOIN flows USING (src_ip, dst_ip)
LEFT JOIN (SELECT f.src_ip AS ip FROM flows f UNION SELECT f.dst_ip FROM flows f) known
       ON known.ip = dst_ip
WHERE (src_ip LIKE '192.168.%' OR src_ip LIKE '10.0.%')
  AND NOT (dst_ip LIKE '192.168.%' OR dst_ip LIKE '10.0.%')
GROUP BY src_ip, dst_ip, known.ip

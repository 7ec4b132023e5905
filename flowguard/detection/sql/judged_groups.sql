-- Every group that a detector examines, with its figures and verdict.
-- uses: examined_flows
SELECT anomaly_type, key_src, key_dst, key_hour,
       count(*) AS total_connections,
       sum(bytes_sent)::BIGINT AS sent,
       sum(bytes_received)::BIGINT AS received,
       avg(bytes_sent) AS avg_bytes_sent,
       avg(ratio_bytes) AS avg_ratio_bytes,
       count(*) FILTER (label = anomaly_type) AS attack_flows,
       first(label ORDER BY "timestamp", label NULLS LAST) AS first_label,
       CASE anomaly_type WHEN 'port_scan' THEN count(DISTINCT dst_port)
                         WHEN 'ddos' THEN count(DISTINCT src_ip)
                         ELSE sent END AS score,
       CASE anomaly_type WHEN 'port_scan' THEN true
                         WHEN 'ddos' THEN sent > 1000000 AND received = 0
                         ELSE avg_ratio_bytes > 100 END IS TRUE AS eligible,
       (eligible AND score > CASE anomaly_type WHEN 'port_scan' THEN 50
                                               WHEN 'ddos' THEN 400
                                               ELSE 100000000 END) IS TRUE AS flagged
FROM examined_flows
GROUP BY anomaly_type, key_src, key_dst, key_hour

-- uses: parsed_feed as parsed_flows, judged_groups
WITH flagged_after AS (
    SELECT anomaly_type, key_src, key_dst, key_hour, batch
    FROM (SELECT DISTINCT received_at::DATE AS batch FROM flow_feed)
    JOIN examined_flows ON received_at::DATE <= batch
    GROUP BY anomaly_type, key_src, key_dst, key_hour, batch
    HAVING CASE anomaly_type
        WHEN 'port_scan' THEN count(DISTINCT dst_port) > 50
        WHEN 'ddos' THEN count(DISTINCT src_ip) > 400 AND sum(bytes_sent) > 1000000
                         AND sum(bytes_received) = 0
        ELSE sum(bytes_sent) > 100000000 AND avg(ratio_bytes) > 100 END
)
SELECT g.anomaly_type, g.key_src AS src_ip, g.key_dst AS dst_ip, g.key_hour AS "hour",
       min(batch) AS opened_on, if(flagged, 'open', 'withdrawn') AS status, score, total_connections
FROM judged_groups g
JOIN flagged_after f ON g.anomaly_type = f.anomaly_type
                    AND g.key_src IS NOT DISTINCT FROM f.key_src
                    AND g.key_dst IS NOT DISTINCT FROM f.key_dst
                    AND g.key_hour IS NOT DISTINCT FROM f.key_hour
GROUP BY ALL

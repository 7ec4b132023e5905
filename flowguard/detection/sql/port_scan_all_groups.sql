-- uses: judged_groups
SELECT key_src AS src_ip, key_hour AS "hour", score AS distinct_ports, total_connections,
       avg_bytes_sent, flagged
FROM judged_groups
WHERE anomaly_type = 'port_scan'

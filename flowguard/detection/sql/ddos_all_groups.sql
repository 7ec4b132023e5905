-- uses: judged_groups
SELECT key_dst AS dst_ip, key_hour AS "hour", score AS distinct_sources,
       sent AS total_bytes_received, received AS total_bytes_sent_back, total_connections, flagged
FROM judged_groups
WHERE anomaly_type = 'ddos'

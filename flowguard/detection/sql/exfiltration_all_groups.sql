-- uses: judged_groups
SELECT key_src AS src_ip, key_dst AS dst_ip, sent AS total_bytes_sent, avg_ratio_bytes,
       total_connections, flagged
FROM judged_groups
WHERE anomaly_type = 'exfiltration'

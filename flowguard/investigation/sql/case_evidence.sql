-- uses: judged_groups
SELECT anomaly_type, "timestamp", src_ip, dst_ip, src_port, dst_port, protocol,
       bytes_sent, bytes_received, duration_ms, packets, flag, label
FROM examined_flows f
WHERE EXISTS (
    SELECT 1 FROM judged_groups g
    WHERE g.flagged AND g.anomaly_type = f.anomaly_type
      AND g.key_src IS NOT DISTINCT FROM f.key_src
      AND g.key_dst IS NOT DISTINCT FROM f.key_dst
      AND g.key_hour IS NOT DISTINCT FROM f.key_hour)

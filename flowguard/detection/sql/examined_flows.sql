-- Each flow once for every detector that examines it, with the key of its group.
-- uses: enriched_flows
SELECT 'port_scan' AS anomaly_type, src_ip AS key_src, NULL AS key_dst, "hour" AS key_hour, *
FROM enriched_flows
UNION ALL
SELECT 'ddos', NULL, dst_ip, "hour", * FROM enriched_flows WHERE is_off_hours = 1
UNION ALL
SELECT 'exfiltration', src_ip, dst_ip, NULL, *
FROM enriched_flows
WHERE is_off_hours = 1 AND is_internal_src = 1

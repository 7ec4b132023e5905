-- uses: judged_groups
SELECT g.anomaly_type, key_src AS src_ip, key_dst AS dst_ip, key_hour AS "hour", total_connections,
       count(r.rule_id) > 0 AS suppressed,
       min(r.rule_id) AS rule_id
FROM judged_groups g
LEFT JOIN allow_rules r
       ON (r.anomaly_type IS NULL OR r.anomaly_type = g.anomaly_type)
      AND (r.src_prefix IS NULL OR starts_with(key_src, r.src_prefix))
      AND (r.dst_prefix IS NULL OR starts_with(key_dst, r.dst_prefix))
WHERE flagged
GROUP BY ALL

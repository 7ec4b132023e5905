-- uses: load_flow_csv as parsed_flows, judged_groups
SELECT anomaly_type,
       (row_number() OVER (
           PARTITION BY anomaly_type
           ORDER BY score DESC, key_src NULLS FIRST, key_dst NULLS FIRST, key_hour NULLS FIRST
       ))::INTEGER AS place,
       count(*) OVER (PARTITION BY anomaly_type) AS cases_detected,
       key_src AS src_ip, key_dst AS dst_ip, key_hour AS "hour",
       score, total_connections, first_label AS label
FROM judged_groups
WHERE flagged
QUALIFY place <= 10

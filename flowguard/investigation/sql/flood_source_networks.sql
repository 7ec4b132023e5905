-- uses: case_evidence, address_networks
SELECT dst_ip, hour("timestamp")::INTEGER AS "hour", owner_name,
       count(*) AS flow_count,
       count(DISTINCT src_ip) AS distinct_sources,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent
FROM case_evidence LEFT JOIN address_networks ON ip = src_ip
WHERE anomaly_type = 'ddos'
GROUP BY ALL

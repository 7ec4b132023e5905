-- uses: address_networks
SELECT s.zone_name AS src_zone, d.zone_name AS dst_zone,
       count(*) AS flow_count,
       count(DISTINCT src_ip) AS distinct_sources,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       coalesce(sum(bytes_received), 0)::BIGINT AS total_bytes_received
FROM flows
LEFT JOIN address_networks s ON s.ip = src_ip
LEFT JOIN address_networks d ON d.ip = dst_ip
GROUP BY src_zone, dst_zone

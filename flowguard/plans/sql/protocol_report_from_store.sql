-- uses: enriched_flows
SELECT port_category, is_off_hours, is_internal_src,
       count(*) AS flow_count,
       count(DISTINCT src_ip) AS distinct_sources,
       sum(bytes_sent)::BIGINT AS total_bytes_sent,
       avg(bytes_per_packet) AS avg_bytes_per_packet
FROM enriched_flows
WHERE protocol = 'UDP'
GROUP BY port_category, is_off_hours, is_internal_src

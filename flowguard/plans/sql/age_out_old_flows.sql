-- uses: timed_flows
SELECT hour_start, src_ip, protocol,
       count(*) AS flow_count,
       count(DISTINCT dst_port) AS distinct_ports,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       coalesce(sum(bytes_received), 0)::BIGINT AS total_bytes_received
FROM timed_flows
WHERE flow_date < DATE '2025-03-10'
GROUP BY hour_start, src_ip, protocol

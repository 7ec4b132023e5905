-- uses: timed_flows
SELECT src_ip, dst_port, hour_start,
       count(DISTINCT dst_ip) - count(DISTINCT dst_ip) FILTER (bytes_received > 0)
           AS silent_targets,
       count(DISTINCT dst_ip) FILTER (bytes_received > 0) AS answering_targets,
       count(*) AS flow_count
FROM timed_flows
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY src_ip, dst_port, hour_start
HAVING silent_targets > 50

-- uses: timed_flows
SELECT src_ip, hour_start,
       count(DISTINCT dst_port) AS distinct_ports,
       count(DISTINCT dst_ip) AS distinct_targets,
       count(*) AS total_connections,
       avg(bytes_sent) AS avg_bytes_sent
FROM timed_flows
WHERE src_ip IS NOT NULL
GROUP BY src_ip, hour_start
HAVING distinct_ports > 50

-- uses: timely_records
SELECT src_ip, hour_start,
       count(DISTINCT dst_port) AS distinct_ports,
       count(*) AS total_connections,
       avg(bytes_sent) AS avg_bytes_sent
FROM timely_records
GROUP BY src_ip, hour_start
HAVING distinct_ports > 50

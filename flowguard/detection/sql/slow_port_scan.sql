-- uses: timed_flows
SELECT src_ip, dst_ip,
       count(DISTINCT dst_port) AS distinct_ports,
       max(hour_ports) AS peak_hour_ports,
       count(DISTINCT hour_start) AS active_hours,
       min("timestamp") AS first_at,
       max("timestamp") AS last_at
FROM (
    SELECT *, count(DISTINCT dst_port) OVER (PARTITION BY src_ip, dst_ip, hour_start) AS hour_ports
    FROM timed_flows
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL)
GROUP BY src_ip, dst_ip
HAVING distinct_ports > 50 AND peak_hour_ports <= 50

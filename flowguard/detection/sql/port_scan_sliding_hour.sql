-- uses: timed_flows
SELECT src_ip,
       max(ports) AS peak_ports,
       first("timestamp" ORDER BY ports DESC, "timestamp") AS peak_at,
       min("timestamp") AS first_alert_at
FROM (
    SELECT src_ip, "timestamp",
           count(DISTINCT dst_port) OVER (
               PARTITION BY src_ip ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW) AS ports
    FROM timed_flows
    WHERE src_ip IS NOT NULL AND dst_port IS NOT NULL)
WHERE ports > 50
GROUP BY src_ip

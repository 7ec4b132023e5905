-- uses: exfiltration_nightly_outbound
SELECT scanner_ip, host_ip, scan_at, dst_ip AS receiver_ip, first_at AS upload_at, total_bytes_sent
FROM (
    SELECT src_ip AS scanner_ip, dst_ip AS host_ip, min("timestamp") AS scan_at
    FROM timed_flows
    WHERE src_ip IS NOT NULL
    GROUP BY src_ip, dst_ip, hour_start
    HAVING count(DISTINCT dst_port) > 50)
JOIN exfiltration_nightly_outbound
  ON src_ip = host_ip AND first_at > scan_at AND first_at <= scan_at + INTERVAL 48 HOURS

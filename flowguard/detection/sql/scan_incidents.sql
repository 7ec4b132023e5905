-- uses: port_scan_clock_hour
WITH alerts AS (
    SELECT src_ip, hour_start,
           hour_start - to_hours(row_number() OVER (PARTITION BY src_ip ORDER BY hour_start)) AS run
    FROM port_scan_clock_hour
)
SELECT src_ip,
       min(hour_start) AS started_at,
       max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(DISTINCT hour_start) AS alert_hours,
       count(*) AS flow_count,
       count(DISTINCT dst_port) AS distinct_ports,
       count(DISTINCT dst_ip) AS distinct_targets
FROM alerts JOIN timed_flows USING (src_ip, hour_start)
GROUP BY src_ip, run

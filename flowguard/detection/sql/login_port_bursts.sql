-- uses: timed_flows
SELECT src_ip, dst_ip, dst_port,
       max(recent) AS peak_flows,
       first("timestamp" ORDER BY recent DESC, "timestamp") AS peak_at,
       count(*) AS flow_count
FROM (
    SELECT *, count(*) OVER (
               PARTITION BY src_ip, dst_ip, dst_port ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 299 SECONDS PRECEDING AND CURRENT ROW) AS recent
    FROM timed_flows
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IN (22, 3389))
GROUP BY src_ip, dst_ip, dst_port
HAVING peak_flows > 20

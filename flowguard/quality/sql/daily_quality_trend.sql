SELECT CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')::DATE END AS flow_date,
       count(*) AS flow_count,
       count(*) FILTER (
           "timestamp" || src_ip || dst_ip || src_port || dst_port || protocol || bytes_sent
           || bytes_received || duration_ms || packets || flag || label IS NULL) AS rows_with_null,
       count(*) - count(DISTINCT f) AS extra_copies,
       count(*) FILTER (src_port NOT BETWEEN 0 AND 65535 OR dst_port NOT BETWEEN 0 AND 65535)
           AS bad_port_rows,
       count(*) FILTER (bytes_sent < 0 OR bytes_received < 0 OR duration_ms < 0 OR packets < 0)
           AS negative_rows,
       count(*) FILTER (protocol NOT IN ('TCP', 'UDP', 'ICMP')) AS odd_protocol_rows
FROM flows f
GROUP BY flow_date

-- uses: timely_records
SELECT dst_ip, hour_start,
       count(DISTINCT src_ip) AS distinct_sources,
       sum(bytes_sent)::BIGINT AS total_bytes_received,
       sum(bytes_received)::BIGINT AS total_bytes_sent_back,
       count(*) AS total_connections
FROM timely_records
WHERE hour("timestamp") <= 6
GROUP BY dst_ip, hour_start
HAVING distinct_sources > 400 AND total_bytes_received > 1000000 AND total_bytes_sent_back = 0

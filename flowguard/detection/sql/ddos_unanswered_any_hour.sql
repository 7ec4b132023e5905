-- uses: timed_flows
SELECT dst_ip, hour_start,
       count(DISTINCT src_ip) FILTER (bytes_received = 0) AS distinct_sources,
       (sum(bytes_sent) FILTER (bytes_received = 0))::BIGINT AS total_bytes_received,
       count(*) FILTER (bytes_received = 0) AS unanswered_flows,
       count(*) FILTER (bytes_received > 0) AS answered_flows
FROM timed_flows
WHERE dst_ip IS NOT NULL
GROUP BY dst_ip, hour_start
HAVING distinct_sources > 400 AND total_bytes_received > 1000000

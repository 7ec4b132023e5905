-- uses: timed_flows
SELECT flow_date, src_ip,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       count(*) AS flow_count
FROM timed_flows
WHERE src_ip IS NOT NULL
GROUP BY flow_date, src_ip

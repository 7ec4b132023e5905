SELECT src_ip, dst_ip, count(*) AS approx_flows, (sum(count(*)) OVER ())::BIGINT AS total_flows
FROM flows
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
GROUP BY src_ip, dst_ip
QUALIFY approx_flows * 1000 >= total_flows

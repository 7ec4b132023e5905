-- uses: timed_flows
SELECT hour_start,
       count(*) AS flow_count,
       if(count(src_ip) > 0, entropy(src_ip), NULL) AS src_entropy,
       if(count(dst_ip) > 0, entropy(dst_ip), NULL) AS dst_entropy,
       if(count(dst_port) > 0, entropy(dst_port), NULL) AS port_entropy
FROM timed_flows
GROUP BY hour_start

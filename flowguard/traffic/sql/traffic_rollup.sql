-- uses: enriched_flows
SELECT (3 - bit_count(grouping(flow_date, protocol, port_category)))::INTEGER AS depth,
       flow_date, protocol, port_category,
       count(*) AS flow_count,
       count(DISTINCT src_ip) AS distinct_sources,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       coalesce(sum(bytes_received), 0)::BIGINT AS total_bytes_received
FROM (SELECT *, "timestamp"::DATE AS flow_date FROM enriched_flows)
GROUP BY ROLLUP (flow_date, protocol, port_category)
HAVING flow_count > 0

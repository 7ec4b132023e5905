-- uses: parsed_flows
WITH ends (ip, peer, outgoing, given, taken, seen) AS (
    SELECT src_ip, dst_ip, true, bytes_sent, bytes_received, "timestamp" FROM parsed_flows
    UNION ALL
    SELECT dst_ip, src_ip, false, bytes_received, bytes_sent, "timestamp" FROM parsed_flows
), services AS (
    SELECT dst_ip AS ip, dst_port AS main_port
    FROM flows
    WHERE bytes_received > 0 AND dst_port IS NOT NULL
    GROUP BY dst_ip, dst_port
    QUALIFY row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, dst_port) = 1
)
SELECT ip,
       count(*) FILTER (outgoing) AS flows_out,
       count(*) FILTER (NOT outgoing) AS flows_in,
       count(DISTINCT peer) FILTER (peer <> ip) AS peers,
       coalesce(sum(given), 0)::BIGINT AS bytes_out,
       coalesce(sum(taken), 0)::BIGINT AS bytes_in,
       main_port,
       min(seen) AS first_seen,
       max(seen) AS last_seen
FROM ends LEFT JOIN services USING (ip)
WHERE ip IS NOT NULL
GROUP BY ip, main_port

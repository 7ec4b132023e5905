-- uses: parsed_flows
SELECT src_ip, dst_ip, "timestamp"
FROM parsed_flows
WHERE src_ip <> dst_ip AND dst_port IN (22, 445, 3389) AND bytes_received > 0

SELECT count(*) AS total_flows,
       count(*) FILTER (label = 'normal') AS normal_flows,
       count(*) FILTER (label = 'port_scan') AS port_scan_flows,
       count(*) FILTER (label = 'ddos') AS ddos_flows,
       count(*) FILTER (label = 'exfiltration') AS exfiltration_flows,
       100 * count(*) FILTER (label <> 'normal') / nullif(count(*), 0) AS anomaly_pct
FROM flows

-- uses: judged_groups
WITH trials (rule_name, anomaly_type, threshold) AS (
    SELECT 'port_scan', 'port_scan', unnest([10, 25, 50, 100, 200])
    UNION ALL SELECT 'ddos', 'ddos', unnest([20, 100, 200, 400, 800])
    UNION ALL SELECT 'ddos_any_reply', 'ddos', unnest([20, 100, 200, 400, 800])
    UNION ALL SELECT 'exfiltration', 'exfiltration', unnest([1e6, 1e7, 1e8, 1e9, 1e10])::BIGINT
), tried AS (
    SELECT rule_name, threshold, attack_flows > 0 AS attack,
           (score > threshold
            AND if(rule_name = 'ddos_any_reply', sent > 1000000, eligible)) IS TRUE AS raised
    FROM trials LEFT JOIN judged_groups USING (anomaly_type)
)
SELECT rule_name, threshold,
       count(*) FILTER (raised) AS cases,
       count(*) FILTER (raised AND attack) AS tp,
       count(*) FILTER (raised AND NOT attack) AS fp,
       count(*) FILTER (NOT raised AND attack) AS fn
FROM tried
GROUP BY rule_name, threshold

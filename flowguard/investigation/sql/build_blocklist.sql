-- uses: suppress_allowed_cases, parsed_flows
WITH cases AS (FROM suppress_allowed_cases WHERE NOT suppressed),
named AS (
    SELECT src_ip AS ip FROM cases WHERE anomaly_type = 'port_scan'
    UNION SELECT dst_ip FROM cases WHERE anomaly_type = 'exfiltration'
    UNION SELECT f.src_ip FROM cases c JOIN parsed_flows f
          ON f.dst_ip IS NOT DISTINCT FROM c.dst_ip AND hour(f."timestamp") = c."hour"
          WHERE anomaly_type = 'ddos'
), offenders AS (
    SELECT ip, list_reduce(try_cast(string_split(ip, '.') AS BIGINT[]), lambda a, b: a * 256 + b) AS number
    FROM named
    WHERE regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
      AND NOT regexp_matches(ip, '^(192\.168|10\.0)\.')
), widest AS (
    SELECT ip, max(bits) AS host_bits, number >> max(bits) << max(bits) AS base
    FROM (FROM offenders, range(33) r(bits)
          QUALIFY count(*) OVER (PARTITION BY bits, number >> bits) = 1::BIGINT << bits)
    GROUP BY ip, number
), hits AS (
    SELECT DISTINCT base, host_bits, record_id, label
    FROM widest LEFT JOIN (SELECT unnest([src_ip, dst_ip]) AS ip, record_id, label FROM flow_feed) USING (ip)
)
SELECT format('{}.{}.{}.{}/{}', base >> 24, (base >> 16) % 256, (base >> 8) % 256, base % 256,
              32 - host_bits) AS cidr,
       1::BIGINT << host_bits AS addresses, count(record_id) AS blocked_records,
       count(*) FILTER (label IN ('port_scan', 'ddos', 'exfiltration')) AS attack_records,
       count(*) FILTER (label = 'normal') AS normal_records
FROM hits
GROUP BY base, host_bits

-- uses: enriched_flows
WITH traits AS (
    SELECT label, [protocol, flag, port_category, is_off_hours::TEXT, is_internal_src::TEXT,
                   (bytes_received > 0)::INT::TEXT,
                   if(bytes_sent >= 0, length(bytes_sent::TEXT), NULL)::TEXT] AS own,
           count(*) AS n
    FROM enriched_flows
    WHERE label IN ('normal', 'port_scan', 'ddos', 'exfiltration')
    GROUP BY ALL
), matches AS (
    SELECT label, [if((chosen >> (i - 1)) % 2 = 1, own[i], NULL) FOR i IN range(1, 8)] AS demand,
           sum(n)::BIGINT AS attack_flows
    FROM traits, range(1, 128) r(chosen)
    WHERE list_count(demand) = bit_count(chosen)
    GROUP BY ALL
), qualified AS (
    SELECT *, (sum(attack_flows) OVER (PARTITION BY demand))::BIGINT AS matched_flows
    FROM matches JOIN (SELECT label, sum(n) AS labelled FROM traits GROUP BY label) USING (label)
    QUALIFY label <> 'normal' AND 5 * attack_flows >= 4 * matched_flows AND 10 * attack_flows >= labelled
)
SELECT label, demand[1] AS protocol, demand[2] AS flag, demand[3] AS port_category,
       demand[4]::INT AS is_off_hours, demand[5]::INT AS is_internal_src,
       demand[6]::INT AS is_answered, demand[7]::INT AS size_digits, matched_flows, attack_flows,
       attack_flows / matched_flows AS precision_rate, attack_flows / labelled AS recall_rate
FROM qualified
ANTI JOIN (
    SELECT label, whole AS demand
    FROM (SELECT label, demand AS whole FROM qualified) JOIN (SELECT label, demand AS part FROM qualified) USING (label)
    WHERE list_count(part) < list_count(whole)
      AND list_bool_and([part[i] IS NULL OR part[i] IS NOT DISTINCT FROM whole[i] FOR i IN range(1, 8)])
) USING (label, demand)

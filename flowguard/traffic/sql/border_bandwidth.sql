-- uses: parsed_flows
WITH crossing AS (
    SELECT epoch_ms("timestamp") AS opens, greatest(duration_ms, 1) AS length,
           regexp_matches(src_ip, '^(192\.168|10\.0)\.') AS outgoing,
           greatest(bytes_sent, 0) AS sent, greatest(bytes_received, 0) AS received
    FROM parsed_flows
    WHERE "timestamp" IS NOT NULL AND outgoing <> regexp_matches(dst_ip, '^(192\.168|10\.0)\.')
), spread AS (
    SELECT *, (least(opens + length, slot + 300000) - greatest(opens, slot)) / length AS share
    FROM (SELECT *, unnest(range(floor(opens / 300000)::BIGINT * 300000, opens + length, 300000)) AS slot
          FROM crossing)
)
SELECT epoch_ms(slot) AS slot_start, count(*) AS active_flows,
       sum(share * if(outgoing, received, sent)) * 8 / 300 AS inbound_bps,
       sum(share * if(outgoing, sent, received)) * 8 / 300 AS outbound_bps
FROM spread
GROUP BY slot

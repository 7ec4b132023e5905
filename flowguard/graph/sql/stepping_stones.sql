-- uses: remote_accesses
SELECT arrival.from_ip, onward.src_ip AS via_ip, onward.dst_ip AS to_ip,
       count(*) AS relayed_flows,
       min(onward."timestamp") AS first_at,
       min(date_diff('second', arrival."timestamp", onward."timestamp")) AS min_delay_seconds
FROM remote_accesses onward
ASOF JOIN (SELECT dst_ip, "timestamp", min(src_ip) AS from_ip FROM remote_accesses GROUP BY ALL)
    AS arrival ON onward.src_ip = arrival.dst_ip AND onward."timestamp" > arrival."timestamp"
WHERE onward."timestamp" <= arrival."timestamp" + INTERVAL 5 MINUTE
  AND onward.dst_ip <> arrival.from_ip
GROUP BY ALL

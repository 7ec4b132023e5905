-- uses: parsed_feed
SELECT sensor_id, date_trunc('hour', received_at) AS hour_start,
       count(*) AS records,
       count(*) - count("timestamp") AS untimed,
       count(*) FILTER (received_at < "timestamp") AS early,
       count(*) FILTER (received_at > "timestamp" + INTERVAL 2 HOURS) AS late,
       count(*) FILTER (src_ip IS NULL OR dst_ip IS NULL) AS missing_address,
       max(date_diff('second', "timestamp", date_trunc('second', received_at))) AS max_delay_seconds
FROM parsed_feed
GROUP BY sensor_id, hour_start

FROM (SELECT DISTINCT * EXCLUDE (record_id, sensor_id) FROM flow_feed)
WINDOW deliveries AS (
    PARTITION BY flow_id, "timestamp", src_ip, dst_ip, src_port, dst_port, protocol, bytes_sent,
                 bytes_received, duration_ms, packets, flag, label
    ORDER BY received_at)
QUALIFY coalesce(received_at > lag(received_at) OVER deliveries + INTERVAL 2 HOURS, true)

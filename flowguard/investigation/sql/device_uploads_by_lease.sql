-- uses: timed_flows
WITH holders AS (
    SELECT src_ip, "timestamp", first(device_id ORDER BY starts_at DESC, lease_id DESC) AS device_id
    FROM timed_flows
    JOIN leases ON ip = src_ip AND "timestamp" >= starts_at
               AND (ends_at IS NULL OR "timestamp" < ends_at)
    GROUP BY src_ip, "timestamp"
)
SELECT device_id,
       count(*) AS flow_count,
       count(DISTINCT src_ip) AS addresses,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       coalesce(sum(bytes_sent) FILTER (is_off_hours = 1), 0)::BIGINT AS night_bytes_sent
FROM timed_flows LEFT JOIN holders USING (src_ip, "timestamp")
WHERE is_internal_src = 1
GROUP BY device_id

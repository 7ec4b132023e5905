SELECT sensor_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT sensor_id, received_at FROM flow_feed)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 30 MINUTES

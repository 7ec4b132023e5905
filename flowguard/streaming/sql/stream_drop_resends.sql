SELECT DISTINCT * EXCLUDE (record_id, sensor_id, received_at) FROM flow_feed

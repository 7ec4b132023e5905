-- uses: parsed_feed
SELECT flow_id, record_id, sensor_id, received_at,
       min(received_at) OVER (PARTITION BY flow_id) AS first_received_at,
       * EXCLUDE (flow_id, record_id, sensor_id, received_at)
FROM parsed_feed
QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY received_at DESC, record_id DESC) = 1

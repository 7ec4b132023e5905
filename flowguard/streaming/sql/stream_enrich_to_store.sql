-- uses: parsed_feed as parsed_flows, store_enriched_flows
SELECT * EXCLUDE (flow_id, sensor_id, received_at) FROM store_enriched_flows

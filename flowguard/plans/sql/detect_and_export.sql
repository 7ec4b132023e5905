-- uses: load_flow_csv as parsed_flows, detection_summary
SELECT * FROM detection_summary

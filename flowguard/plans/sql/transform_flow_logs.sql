-- uses: load_flow_csv as parsed_flows, enriched_flows
SELECT * FROM enriched_flows

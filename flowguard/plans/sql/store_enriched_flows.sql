-- uses: enriched_flows
SELECT * REPLACE (nullif(protocol, '') AS protocol) FROM enriched_flows

-- uses: parsed_feed as parsed_flows, detect_exfiltration
SELECT * EXCLUDE (label) FROM detect_exfiltration

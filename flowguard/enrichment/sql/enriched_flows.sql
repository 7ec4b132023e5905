-- uses: parsed_flows
SELECT *,
       hour("timestamp")::INTEGER AS "hour",
       (dayofweek("timestamp") + 1)::INTEGER AS day_of_week,
       (hour("timestamp") <= 6)::INTEGER AS is_off_hours,
       CASE WHEN bytes_received > 0 THEN bytes_sent / bytes_received ELSE -1 END AS ratio_bytes,
       CASE WHEN packets > 0 THEN bytes_sent / packets ELSE 0 END AS bytes_per_packet,
       (src_ip LIKE '192.168.%' OR src_ip LIKE '10.0.%')::INTEGER AS is_internal_src,
       CASE WHEN dst_port < 1024 THEN 'well_known'
            WHEN dst_port < 49152 THEN 'registered'
            ELSE 'ephemeral' END AS port_category
FROM parsed_flows

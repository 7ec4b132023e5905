-- uses: enriched_flows
SELECT label, feature,
       count(amount) AS n,
       avg(amount) AS mean,
       stddev_samp(amount) AS stddev,
       median(amount) AS median
FROM enriched_flows
UNPIVOT INCLUDE NULLS (amount FOR feature IN (
    bytes_sent, bytes_received, duration_ms, packets,
    ratio_bytes, bytes_per_packet, is_off_hours, is_internal_src))
GROUP BY label, feature

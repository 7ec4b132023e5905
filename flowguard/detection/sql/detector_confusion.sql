-- uses: detector_names, judged_groups
SELECT anomaly_type,
       count(*) FILTER (flagged AND attack_flows > 0) AS tp,
       count(*) FILTER (flagged AND attack_flows = 0) AS fp,
       count(*) FILTER (NOT flagged AND attack_flows > 0) AS fn,
       count(*) FILTER (NOT flagged AND attack_flows = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision_rate,
       tp / nullif(tp + fn, 0) AS recall_rate
FROM detector_names LEFT JOIN judged_groups USING (anomaly_type)
GROUP BY anomaly_type

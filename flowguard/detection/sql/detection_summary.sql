-- uses: detector_names, judged_groups
SELECT anomaly_type, count(*) FILTER (flagged) AS cases_detected
FROM detector_names LEFT JOIN judged_groups USING (anomaly_type)
GROUP BY anomaly_type

-- uses: detector_names, judged_groups
SELECT *, caught_flows / nullif(labelled_flows, 0) AS coverage
FROM (
    SELECT d.anomaly_type,
           (SELECT count(*) FROM flows WHERE label = d.anomaly_type) AS labelled_flows,
           coalesce(sum(attack_flows), 0)::BIGINT AS examined_flows,
           coalesce(sum(attack_flows) FILTER (flagged), 0)::BIGINT AS caught_flows,
           coalesce(sum(total_connections - attack_flows) FILTER (flagged), 0)::BIGINT
               AS bystander_flows
    FROM detector_names d LEFT JOIN judged_groups g ON g.anomaly_type = d.anomaly_type
    GROUP BY d.anomaly_type)

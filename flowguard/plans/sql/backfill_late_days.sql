-- uses: parsed_flows, parsed_feed
SELECT "timestamp"::DATE AS flow_date,
       count(*) AS flow_count,
       count(record_id) AS added_flows,
       count(DISTINCT src_ip) AS distinct_sources,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       CASE added_flows WHEN 0 THEN 'kept' WHEN flow_count THEN 'new' ELSE 'refreshed' END AS state
FROM (SELECT * FROM parsed_flows UNION ALL BY NAME SELECT * FROM parsed_feed)
GROUP BY flow_date

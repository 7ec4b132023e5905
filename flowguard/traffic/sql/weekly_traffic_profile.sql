-- uses: timed_flows
SELECT day_of_week, "hour",
       count("timestamp") AS flow_count,
       count(*) FILTER (is_internal_src = 1) AS internal_flows,
       count(*) FILTER (label IN ('port_scan', 'ddos', 'exfiltration')) AS attack_flows,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       count("timestamp") / nullif(sum(count("timestamp")) OVER (), 0) AS flow_share
FROM (SELECT (n // 24 + 1)::INTEGER AS day_of_week, (n % 24)::INTEGER AS "hour"
      FROM range(168) t(n))
LEFT JOIN timed_flows USING (day_of_week, "hour")
GROUP BY day_of_week, "hour"

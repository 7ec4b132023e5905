WITH ports AS (
    SELECT src_ip,
           count(*) FILTER (NOT live) AS archived,
           count(*) FILTER (live) AS fed,
           (sum(archived) OVER (PARTITION BY src_ip))::BIGINT AS archive_flows,
           (sum(fed) OVER (PARTITION BY src_ip))::BIGINT AS feed_flows
    FROM (SELECT src_ip, dst_port, false AS live FROM flows
          UNION ALL SELECT src_ip, dst_port, true FROM flow_feed)
    WHERE src_ip IS NOT NULL AND dst_port IS NOT NULL
    GROUP BY src_ip, dst_port
)
SELECT src_ip, archive_flows, feed_flows,
       sum(abs(archived / archive_flows - fed / feed_flows)) / 2 AS drift,
       count(*) FILTER (archived = 0) AS new_ports
FROM ports
WHERE archive_flows >= 20 AND feed_flows >= 20
GROUP BY src_ip, archive_flows, feed_flows

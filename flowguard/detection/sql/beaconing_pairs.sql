-- uses: timed_flows
SELECT src_ip, dst_ip, dst_port,
       count(*) AS contacts,
       min("timestamp") AS first_at,
       avg(gap) AS mean_gap_seconds,
       stddev_pop(gap) / avg(gap) AS gap_variation
FROM (
    SELECT *, epoch("timestamp" - lag("timestamp") OVER (
               PARTITION BY src_ip, dst_ip, dst_port ORDER BY "timestamp")) AS gap
    FROM (SELECT DISTINCT src_ip, dst_ip, dst_port, "timestamp" FROM timed_flows)
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL)
GROUP BY src_ip, dst_ip, dst_port
HAVING contacts > 20 AND gap_variation < 0.1

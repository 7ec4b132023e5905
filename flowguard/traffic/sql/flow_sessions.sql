-- uses: timed_flows
WITH marked AS (
    SELECT *, epoch("timestamp" - lag("timestamp") OVER (
               PARTITION BY src_ip, dst_ip ORDER BY "timestamp")) > 1800 AS begins
    FROM timed_flows
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (begins) OVER (PARTITION BY src_ip, dst_ip ORDER BY "timestamp") AS nth
    FROM marked
)
SELECT src_ip, dst_ip,
       min("timestamp") AS started_at,
       max("timestamp") AS ended_at,
       count(*) AS flow_count,
       count(DISTINCT dst_port) AS distinct_ports,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       coalesce(sum(bytes_received), 0)::BIGINT AS total_bytes_received
FROM numbered
GROUP BY src_ip, dst_ip, nth

-- uses: timed_flows
WITH steps AS (
    SELECT dst_ip,
           unnest(["timestamp", "timestamp" + to_milliseconds(duration_ms)]) AS moment,
           unnest([1, -1]) AS step
    FROM timed_flows
    WHERE dst_ip IS NOT NULL AND duration_ms > 0
)
SELECT dst_ip,
       max(open_flows)::BIGINT AS peak_open,
       first(moment ORDER BY open_flows DESC, moment) AS peak_at,
       count(*) FILTER (step = 1) AS flow_count
FROM (SELECT *, sum(step) OVER (PARTITION BY dst_ip ORDER BY moment) AS open_flows FROM steps)
GROUP BY dst_ip

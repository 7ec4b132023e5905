-- uses: parsed_flows
SELECT column_name,
       count(amount) AS "count",
       avg(amount) AS mean,
       stddev_samp(amount) AS stddev,
       min(amount) AS "min",
       max(amount) AS "max"
FROM (SELECT unnest(['bytes_sent', 'bytes_received', 'duration_ms', 'packets']) AS column_name)
LEFT JOIN (
    SELECT * FROM parsed_flows
    UNPIVOT (amount FOR column_name IN (bytes_sent, bytes_received, duration_ms, packets))
) USING (column_name)
GROUP BY column_name

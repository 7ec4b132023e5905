-- uses: daily_senders
SELECT d.src_ip, d.flow_date, d.total_bytes_sent,
       count(*) AS baseline_days,
       avg(b.total_bytes_sent) AS baseline_mean,
       (d.total_bytes_sent - baseline_mean) / stddev_samp(b.total_bytes_sent) AS z_score
FROM daily_senders d
JOIN daily_senders b ON b.src_ip = d.src_ip AND d.flow_date - b.flow_date BETWEEN 1 AND 7
GROUP BY d.src_ip, d.flow_date, d.total_bytes_sent
HAVING baseline_days >= 3 AND min(b.total_bytes_sent) < max(b.total_bytes_sent) AND z_score > 3

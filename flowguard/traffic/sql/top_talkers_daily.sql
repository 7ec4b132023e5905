-- uses: daily_senders
SELECT flow_date,
       (row_number() OVER (PARTITION BY flow_date ORDER BY total_bytes_sent DESC, src_ip))::INTEGER
           AS place,
       src_ip, total_bytes_sent, flow_count,
       total_bytes_sent / nullif(sum(total_bytes_sent) OVER (PARTITION BY flow_date), 0)
           AS day_share
FROM daily_senders
QUALIFY place <= 10

-- uses: timed_flows
WITH contacts AS (
    SELECT * FROM timed_flows WHERE src_ip IS NOT NULL AND dst_port IS NOT NULL
), detections AS (
    SELECT src_ip, hour_start, min("timestamp") AS detected_at
    FROM contacts
    GROUP BY src_ip, hour_start, dst_port
    QUALIFY row_number() OVER (PARTITION BY src_ip, hour_start ORDER BY detected_at) = 51
)
SELECT src_ip, hour_start, min("timestamp") AS first_at, detected_at,
       date_diff('second', first_at, detected_at) AS delay_seconds,
       count(*) FILTER ("timestamp" > detected_at) AS flows_after
FROM detections JOIN contacts USING (src_ip, hour_start)
GROUP BY src_ip, hour_start, detected_at

-- uses: timely_records
SELECT c.record_id, p.record_id AS probe_record_id, src_ip, dst_ip, dst_port,
       c."timestamp" AS connected_at,
       date_diff('second', p."timestamp", c."timestamp") AS gap_seconds
FROM timely_records c JOIN timely_records p USING (src_ip, dst_ip, dst_port)
WHERE (dst_ip LIKE '192.168.%' OR dst_ip LIKE '10.0.%')
  AND NOT (src_ip LIKE '192.168.%' OR src_ip LIKE '10.0.%')
  AND p.flag = 'SYN' AND p.bytes_received = 0 AND c.bytes_received > 0
  AND gap_seconds BETWEEN 1 AND 600

-- uses: typed_lines
WITH good_headers AS (
    SELECT file_id
    FROM split_lines
    WHERE is_header AND [lower(field) FOR field IN fields] IS NOT DISTINCT FROM [
        'timestamp', 'src_ip', 'dst_ip', 'src_port', 'dst_port', 'protocol', 'bytes_sent',
        'bytes_received', 'duration_ms', 'packets', 'flag', 'label']
)
SELECT file_id,
       file_id IN (SELECT file_id FROM good_headers) AS header_ok,
       count(line_no) AS data_lines,
       count(*) FILTER (len(fields) <> 12) AS wrong_width_lines,
       min("timestamp") AS first_time,
       max("timestamp") AS last_time
FROM (SELECT DISTINCT file_id FROM flow_lines) LEFT JOIN typed_lines USING (file_id)
GROUP BY file_id

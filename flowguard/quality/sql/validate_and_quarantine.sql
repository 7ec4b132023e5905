-- uses: typed_lines
SELECT file_id, line_no,
       CASE WHEN len(fields) <> 12 THEN 'field_count'
            WHEN fields[1] IS NOT NULL AND "timestamp" IS NULL THEN 'bad_timestamp'
            WHEN list_count(list_select(fields, [4, 5, 7, 8, 9, 10]))
                 > list_count([src_port, dst_port, bytes_sent, bytes_received,
                               duration_ms, packets])
                 THEN 'bad_number'
            WHEN list_count(fields[1:3]) < 3 THEN 'missing_value' END AS reason,
       raw_line
FROM typed_lines
WHERE reason IS NOT NULL

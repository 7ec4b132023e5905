-- uses: typed_lines
SELECT * EXCLUDE (file_id, line_no, raw_line, fields) FROM typed_lines

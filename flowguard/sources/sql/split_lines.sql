-- The lines that aren't blank, with their fields unquoted; an empty field is null.
SELECT file_id, line_no, raw_line,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM flow_lines
WHERE trim(raw_line, ' ') <> ''

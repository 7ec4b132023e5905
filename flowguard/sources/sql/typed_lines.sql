-- The data lines with their twelve typed values.
-- uses: split_lines
SELECT file_id, line_no, raw_line, fields,
       CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS "timestamp",
       fields[2] AS src_ip,
       fields[3] AS dst_ip,
       try_cast(numbers[4] AS INTEGER) AS src_port,
       try_cast(numbers[5] AS INTEGER) AS dst_port,
       fields[6] AS protocol,
       try_cast(numbers[7] AS BIGINT) AS bytes_sent,
       try_cast(numbers[8] AS BIGINT) AS bytes_received,
       try_cast(numbers[9] AS INTEGER) AS duration_ms,
       try_cast(numbers[10] AS INTEGER) AS packets,
       fields[11] AS flag,
       fields[12] AS label
FROM (
    SELECT *, [if(regexp_full_match(field, '[+-]?\d+'), field, NULL) FOR field IN fields] AS numbers
    FROM split_lines
    WHERE NOT is_header)

-- uses: typed_lines
SELECT file_id,
       count(*) AS flow_count,
       count(*) - count("timestamp") AS untimed_flows,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
       max("timestamp") AS last_time
FROM typed_lines
GROUP BY file_id

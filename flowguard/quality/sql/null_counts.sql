-- uses: parsed_flows
SELECT unnest(['timestamp', 'src_ip', 'dst_ip', 'src_port', 'dst_port', 'protocol', 'bytes_sent',
               'bytes_received', 'duration_ms', 'packets', 'flag', 'label']) AS column_name,
       unnest(['timestamp_ntz', 'string', 'string', 'int', 'int', 'string', 'bigint',
               'bigint', 'int', 'int', 'string', 'string']) AS data_type,
       true AS nullable,
       count(*) - unnest([
           count("timestamp"), count(src_ip), count(dst_ip), count(src_port), count(dst_port),
           count(protocol), count(bytes_sent), count(bytes_received), count(duration_ms),
           count(packets), count(flag), count(label)]) AS "nulls"
FROM parsed_flows

WITH parts AS (
    SELECT *,
           try_strptime(regexp_extract(trim("timestamp", ' '),
                            '^((\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})[ T]\d?\d:\d\d:\d\d)(\.\d+)?$', 1)
                            .replace('T', ' '),
                        ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']) AS moment,
           [[try_cast(octet AS UTINYINT) FOR octet IN regexp_extract(
                trim(address, ' '), '^(::ffff:)?(\d+\.\d+\.\d+\.\d+)(:\d+)?$', 2).string_split('.')]
            FOR address IN [src_ip, dst_ip]] AS octets
    FROM flows
), respelled AS (
    SELECT *,
           coalesce(strftime(moment, '%Y-%m-%d %H:%M:%S'), "timestamp") AS new_time,
           if(list_count(octets[1]) = 4, array_to_string(octets[1], '.'), src_ip) AS new_src,
           if(list_count(octets[2]) = 4, array_to_string(octets[2], '.'), dst_ip) AS new_dst,
           CASE WHEN upper(trim(protocol, ' ')) IN ('ICMP', '1') THEN 'ICMP'
                WHEN upper(trim(protocol, ' ')) IN ('TCP', '6') THEN 'TCP'
                WHEN upper(trim(protocol, ' ')) IN ('UDP', '17') THEN 'UDP'
                ELSE protocol END AS new_protocol,
           if(upper(trim(flag, ' ')) IN ('SYN', 'RST', 'SYN-ACK', 'ACK', 'PSH-ACK', 'FIN', 'N/A'),
              upper(trim(flag, ' ')), flag) AS new_flag,
           if(lower(trim(label, ' ')) IN ('normal', 'port_scan', 'ddos', 'exfiltration'),
              lower(trim(label, ' ')), label) AS new_label
    FROM parts
)
SELECT new_time AS "timestamp", new_src AS src_ip, new_dst AS dst_ip, src_port, dst_port,
       new_protocol AS protocol, bytes_sent, bytes_received, duration_ms, packets,
       new_flag AS flag, new_label AS label,
       concat_ws(',', if(new_time <> r."timestamp", 'timestamp', NULL),
                      if(new_src <> r.src_ip, 'src_ip', NULL),
                      if(new_dst <> r.dst_ip, 'dst_ip', NULL),
                      if(new_protocol <> r.protocol, 'protocol', NULL),
                      if(new_flag <> r.flag, 'flag', NULL),
                      if(new_label <> r.label, 'label', NULL)) AS repaired
FROM respelled r

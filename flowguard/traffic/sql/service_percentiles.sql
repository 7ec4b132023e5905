SELECT protocol, dst_port, flow_count,
       sizes[(flow_count * 50 + 99) // 100] AS p50_bytes,
       sizes[(flow_count * 95 + 99) // 100] AS p95_bytes,
       sizes[(flow_count * 99 + 99) // 100] AS p99_bytes,
       sizes[flow_count] AS max_bytes,
       (list_position(list_reverse(sizes), p99_bytes) - 1)::BIGINT AS flows_above_p99
FROM (
    SELECT protocol, dst_port, count(*) AS flow_count, list_sort(list(bytes_sent)) AS sizes
    FROM flows
    WHERE protocol IS NOT NULL AND dst_port IS NOT NULL AND bytes_sent IS NOT NULL
    GROUP BY protocol, dst_port)

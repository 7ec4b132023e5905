SELECT *, count(*) AS copies
FROM flows f
WHERE NOT EXISTS (
    SELECT 1 FROM flows other
    WHERE other.src_port > other.dst_port
      AND other."timestamp" = f."timestamp" AND other.protocol = f.protocol
      AND other.src_ip = f.dst_ip AND other.dst_ip = f.src_ip
      AND other.src_port = f.dst_port AND other.dst_port = f.src_port)
GROUP BY ALL

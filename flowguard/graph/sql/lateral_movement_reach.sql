-- uses: remote_accesses
WITH RECURSIVE chained AS (
    SELECT * FROM remote_accesses
    WHERE src_ip IN (SELECT ip FROM watchlist) AND "timestamp" IS NOT NULL
    UNION
    SELECT a.*
    FROM chained c JOIN remote_accesses a ON a.src_ip = c.dst_ip AND a."timestamp" > c."timestamp"
)
SELECT dst_ip AS ip,
       min("timestamp") AS reached_at,
       first(src_ip ORDER BY "timestamp", src_ip) AS via_ip
FROM chained ANTI JOIN watchlist w ON w.ip = dst_ip
GROUP BY dst_ip

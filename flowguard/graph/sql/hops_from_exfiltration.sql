-- uses: remote_links, detect_exfiltration
WITH RECURSIVE reached (ip, hops, origin_ip) USING KEY (ip) AS (
    SELECT DISTINCT src_ip, 0, src_ip FROM detect_exfiltration
    UNION ALL
    SELECT dst_ip, min(r.hops) + 1, min(r.origin_ip)
    FROM reached r JOIN remote_links ON src_ip = r.ip
    WHERE dst_ip NOT IN (SELECT ip FROM recurring.reached)
    GROUP BY dst_ip
)
SELECT * FROM reached

WITH targets AS (
    SELECT src_ip, dst_ip, count(*) OVER (PARTITION BY src_ip) AS size
    FROM (SELECT DISTINCT src_ip, dst_ip FROM flows)
    WHERE (src_ip LIKE '192.168.%' OR src_ip LIKE '10.0.%') AND dst_ip IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.src_ip AS ip_a, b.src_ip AS ip_b,
       count(*) AS shared_targets,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM targets a JOIN targets b ON a.dst_ip = b.dst_ip AND a.src_ip < b.src_ip
GROUP BY a.src_ip, a.size, b.src_ip, b.size
HAVING jaccard >= 0.5

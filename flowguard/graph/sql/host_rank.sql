WITH RECURSIVE edges AS (
    SELECT DISTINCT src_ip, dst_ip FROM flows WHERE src_ip <> dst_ip AND bytes_received > 0
), hosts AS (
    SELECT ip, count(*) FILTER (ip = dst_ip) AS in_degree,
           count(*) FILTER (ip = src_ip) AS out_degree, count(*) OVER () AS n
    FROM (SELECT *, unnest([src_ip, dst_ip]) AS ip FROM edges)
    GROUP BY ip
), scores (iteration, ip, out_degree, score) AS (
    SELECT 0, ip, out_degree, 1 / n FROM hosts
    UNION ALL
    SELECT done + 1, h.ip, h.out_degree, 0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + stuck / n)
    FROM (SELECT iteration AS done, coalesce(sum(score) FILTER (out_degree = 0), 0) AS stuck
          FROM scores
          GROUP BY iteration)
    JOIN hosts h ON done < 20
    LEFT JOIN (SELECT dst_ip, sum(s.score / s.out_degree) AS inflow
               FROM scores s JOIN edges ON src_ip = s.ip
               GROUP BY dst_ip) ON dst_ip = h.ip
)
SELECT ip, score, in_degree, hosts.out_degree FROM scores JOIN hosts USING (ip) WHERE iteration = 20

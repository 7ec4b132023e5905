-- uses: remote_links
WITH RECURSIVE connected (ip, other) AS (
    SELECT src_ip, src_ip FROM remote_links
    UNION
    SELECT ip, dst_ip FROM connected JOIN remote_links ON src_ip = other
)
SELECT ip, min(other) AS component_ip, count(*) AS component_size FROM connected GROUP BY ip

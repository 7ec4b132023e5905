WITH addresses AS (
    SELECT ip, CASE WHEN regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
                    THEN list_reduce(string_split(ip, '.')::BIGINT[], lambda a, b: a * 256 + b) END AS number
    FROM (SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip FROM flows)
), flipped AS (
    SELECT ip, xor(number, sum((sha256('example-secret:' || left(lpad(bin(number), 32, '0'), depth)) >= '8')::BIGINT
                               << (31 - depth))::BIGINT) AS n
    FROM addresses, range(32) r(depth)
    GROUP BY ip, number
), pseudonyms AS (
    SELECT ip, coalesce(format('{}.{}.{}.{}', n >> 24, (n >> 16) % 256, (n >> 8) % 256, n % 256),
                        sha256('example-secret#' || ip)) AS pseudonym
    FROM flipped
)
SELECT f.* REPLACE (s.pseudonym AS src_ip, d.pseudonym AS dst_ip),
       regexp_matches(f.src_ip, '^(192\.168|10\.0)\.')::INT AS is_internal_src,
       regexp_matches(f.dst_ip, '^(192\.168|10\.0)\.')::INT AS is_internal_dst
FROM flows f
LEFT JOIN pseudonyms s ON s.ip = f.src_ip
LEFT JOIN pseudonyms d ON d.ip = f.dst_ip

-- Each well-formed address of the archive with the narrowest network that contains it.
WITH texts AS (
    SELECT src_ip AS ip FROM flows
    UNION SELECT dst_ip FROM flows
    UNION SELECT split_part(cidr, '/', 1) FROM networks
), numbered AS (
    SELECT ip, octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS number
    FROM (SELECT ip, try_cast(string_split(ip, '.') AS UTINYINT[])::BIGINT[] AS octets FROM texts)
    WHERE len(octets) = 4 AND array_to_string(octets, '.') = ip
), ranges AS (
    SELECT bits, number >> (32 - bits) AS prefix, min(network_id) AS network_id
    FROM (SELECT *, try_cast(split_part(cidr, '/', 2) AS UTINYINT)::INTEGER AS bits FROM networks)
    JOIN numbered ON ip = split_part(cidr, '/', 1)
    WHERE cidr = ip || '/' || bits AND bits <= 32
    GROUP BY ALL
)
SELECT ip, zone_name, owner_name
FROM (SELECT ip, bits, number >> (32 - bits) AS prefix
      FROM (SELECT *, unnest(range(33)) AS bits FROM numbered))
JOIN ranges USING (bits, prefix)
JOIN networks USING (network_id)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY bits DESC) = 1

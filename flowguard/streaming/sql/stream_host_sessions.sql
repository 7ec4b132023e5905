-- uses: timely_records
WITH marked AS (
    SELECT *, epoch("timestamp" - lag("timestamp") OVER (
               PARTITION BY src_ip ORDER BY "timestamp")) > 900 AS begins
    FROM timely_records
    WHERE src_ip IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY src_ip ORDER BY "timestamp") AS nth
    FROM marked
)
SELECT src_ip,
       min("timestamp") AS started_at,
       max("timestamp") AS ended_at,
       count(*) AS records,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent
FROM numbered
GROUP BY src_ip, nth

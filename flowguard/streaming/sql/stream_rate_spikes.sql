-- uses: timely_records
WITH RECURSIVE counts AS (
    SELECT dst_ip, hour_start, count(*) AS records,
           row_number() OVER (PARTITION BY dst_ip ORDER BY hour_start) AS nth
    FROM timely_records
    WHERE dst_ip IS NOT NULL
    GROUP BY dst_ip, hour_start
), walked AS (
    SELECT *, NULL::DOUBLE AS baseline, records::DOUBLE AS moving FROM counts WHERE nth = 1
    UNION ALL
    SELECT c.*, w.moving, 0.75 * w.moving + 0.25 * c.records
    FROM walked w JOIN counts c ON c.dst_ip = w.dst_ip AND c.nth = w.nth + 1
)
SELECT dst_ip, hour_start, records, baseline FROM walked WHERE records > 5 * baseline

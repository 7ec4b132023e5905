-- The feed with parsed times.
SELECT * REPLACE (
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp")
FROM flow_feed

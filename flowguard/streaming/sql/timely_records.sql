-- The records that arrived within two hours of their flow, with its clock hour.
-- uses: parsed_feed
SELECT *, date_trunc('hour', "timestamp") AS hour_start
FROM parsed_feed
WHERE received_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 2 HOURS

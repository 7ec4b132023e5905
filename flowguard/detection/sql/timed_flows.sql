-- The flows that have a time, with their clock hour and date.
-- uses: enriched_flows
SELECT *, date_trunc('hour', "timestamp") AS hour_start, "timestamp"::DATE AS flow_date
FROM enriched_flows
WHERE "timestamp" IS NOT NULL

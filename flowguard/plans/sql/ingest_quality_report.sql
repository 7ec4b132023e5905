-- uses: load_flow_csv as parsed_flows, label_distribution, null_counts, numeric_stats
SELECT 'total' AS section, 'flows' AS item, 'count' AS metric, count(*)::DOUBLE AS "value"
FROM parsed_flows
UNION ALL
SELECT 'label', label, unnest(['count', 'pct']), unnest(["count", pct]) FROM label_distribution
UNION ALL
SELECT 'nulls', column_name, 'count', "nulls" FROM null_counts
UNION ALL
SELECT 'stats', column_name, unnest(['count', 'mean', 'stddev', 'min', 'max']),
       unnest(["count", mean, stddev, "min", "max"])
FROM numeric_stats
